from deskmetrics.plans.maintenance.incremental import wide_table_incremental_refresh
from tests.scaling.work import count_exchanged_rows
from tests.support import assert_same_rows, expected_rows


def test_reading_refreshed_table_does_not_shuffle_unchanged_rows(
    spark, desk, as_if_large
):
    wide_df = wide_table_incremental_refresh(spark, desk.data_dir)
    assert count_exchanged_rows([wide_df], "comments") < 100
    assert_same_rows(
        wide_df, expected_rows(wide_table_incremental_refresh, desk.data_dir)
    )
