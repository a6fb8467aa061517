"""Pipeline that builds a training mix from raw documents.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared
folder and read back, so losing an executor never recomputes more than part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from deskmetrics.llm.decontamination import drop_contaminated
from deskmetrics.llm.line_dedup import deduplicate_lines
from deskmetrics.llm.mixing import assign_cyclic_weights, apply_mix, plan_mix
from deskmetrics.llm.quality_rules import drop_low_quality, select_trusted_documents
from deskmetrics.llm.simhash import drop_near_duplicates
from deskmetrics.llm.tables import read_table, unpack_rows
from deskmetrics.sources.folders import resolve_output_folder, temporary_folder
from deskmetrics.sources.sinks import read_with_schema_of


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike those that ``labels`` marks as good.

    Null and empty texts are dropped. Duplicate rows get the same result; other columns are ignored.
    """
    return drop_low_quality(
        docs, select_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and update ``n_chars``.

    Every row is kept, even if all its lines are removed. Null text stays null.
    """
    # Pack the other columns into a struct so the operator's count columns cannot overwrite them.
    packed_df = docs.select(
        struct("*").withField("text", lit("")).alias("row"), "doc_id", "text"
    )
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(col("n_dropped") > 0, length).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(deduplicate_lines(packed_df), **updates)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near duplicates, choosing the smallest id.

    Null and blank texts form one group. Rows with a null id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with ``benchmark`` passages.

    Null and empty texts are kept. Rows with the same id, including null, are filtered as a group.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus at its current total size, with source weights cycling through 1, 2, 3.

    Returns one row per sampled copy, in training order, adding or overwriting ``epoch`` and
    ``mix_offset``. Null is treated as a separate source, and texts without words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the result to a new ``training_mix`` table.

    Every stage preserves extra columns and accepts empty input.
    """
    docs = read_table(spark, sf_dir, "documents")
    with temporary_folder(spark, "corpus-stages") as staging_dir:
        output_paths = [staging_dir / name for name, _ in STAGES[:-1]]
        output_paths.append(
            resolve_output_folder(spark, output_dir, "corpus_pipeline") / "training_mix"
        )
        for (_, stage), output_path in zip(STAGES, output_paths):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(str(output_path))
            docs = read_with_schema_of(stage_df, output_path)
    return docs
