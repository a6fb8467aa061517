"""Catalog of the support desk's input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from deskmetrics.sources.schemas import SCHEMAS, validate_schema

CORE_TABLES = ("support_tickets", "agents", "members", "survey_responses")


@dataclass(frozen=True)
class DeskCatalog:
    """Input tables in ``data_dir``, each stored as a ``<table>.parquet`` file or folder.

    Tables are read with their declared schemas, which avoids a schema inference job.
    """

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of table ``name``."""
        return f"{self.data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read table ``name`` with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def check(self, *names: str) -> None:
        """Validate the named tables' files against their declared schemas, raising on a mismatch.

        :meth:`read` alone would fill a missing column with nulls.
        """
        for name in names:
            df = self.spark.read.option("mergeSchema", True).parquet(self.path(name))
            validate_schema(df, name)

    @property
    def tickets(self) -> DataFrame:
        """The ticket snapshot. Rows with the same ``ticket_id`` are exact duplicates."""
        return self.read("support_tickets")

    @property
    def agents(self) -> DataFrame:
        """The current roster, one row per agent."""
        return self.read("agents")

    @property
    def members(self) -> DataFrame:
        """Member records, one row per member."""
        return self.read("members")

    @property
    def surveys(self) -> DataFrame:
        """Survey responses, zero or more per ticket. All columns are nullable."""
        return self.read("survey_responses")

    @property
    def updates(self) -> DataFrame:
        """The ticket change feed. Rows with the same ``update_id`` are exact duplicates."""
        return self.read("ticket_updates")

    @property
    def messages(self) -> DataFrame:
        """Raw JSON survey messages. Rows with the same ``message_id`` are exact duplicates."""
        return self.read("survey_messages")

    @property
    def export_lines(self) -> DataFrame:
        """Raw CSV exports from the branch desks, one row per line."""
        return self.read("ticket_export_lines")

    @property
    def moves(self) -> DataFrame:
        """The log of agents' team and location assignments."""
        return self.read("agent_moves")

    @property
    def links(self) -> DataFrame:
        """Tickets marked as duplicates or follow-ups of other tickets."""
        return self.read("ticket_links")

    @property
    def member_updates(self) -> DataFrame:
        """The member change feed. Rows with the same ``change_id`` are exact duplicates."""
        return self.read("member_updates")

    @property
    def erasure_requests(self) -> DataFrame:
        """Data erasure requests, zero or more per member."""
        return self.read("erasure_requests")

    @property
    def shifts(self) -> DataFrame:
        """The shift schedule, one row per shift. Unassigned shifts have no agent."""
        return self.read("agent_shifts")

    @property
    def work_log(self) -> DataFrame:
        """Active work intervals on tickets. Rows with the same ``work_id`` are exact duplicates."""
        return self.read("ticket_work_log")
