r"""Chat template formatting for training, with a loss mask over the assistant's messages.

The format is ``<s><|turn|>user<|text|>Hi<|end|><|turn|>assistant<|text|>Hello<|end|></s>``.
Control strings in a role or text are escaped with a backslash after the first character, so ``</s>``
becomes ``<\/s>``; already escaped ones get an additional backslash. Escaping is reversible, leaves
all other text unchanged, and prevents message content from injecting a turn.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from deskmetrics.llm.reply_trees import select_best_paths, turns_to_reply_trees
from deskmetrics.llm.tables import read_table
from deskmetrics.llm.text import let, null_to_empty

BEGIN = "<s>"
TURN = "<|turn|>"
TEXT = "<|text|>"
END_TURN = "<|end|>"
END = "</s>"
# The template's own markers, plus special tokens used by common tokenizers.
CONTROL_STRINGS = (
    BEGIN,
    TURN,
    TEXT,
    END_TURN,
    END,
    "<|endoftext|>",
    "[INST]",
    "[/INST]",
)
LOSS_ROLE = "assistant"

_CONTROL_START_PATTERN = "|".join(
    rf"{re.escape(s[0])}(?=\\*+{re.escape(s[1:])})" for s in CONTROL_STRINGS
)


def escape(text: Column | str) -> Column:
    """Escape control strings in the text, treating null as an empty string."""
    return regexp_replace(null_to_empty(text), f"({_CONTROL_START_PATTERN})", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")


def format_chats(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Format each reply-tree path from :func:`select_best_paths` as one conversation.

    Returns ``conv_id``, ``branch``, ``branch_score``, the ``formatted`` text and its
    ``loss_spans``: the zero-based ``start`` and ``length`` of each assistant text, in UTF-8 bytes.
    Null roles and texts become empty strings, and text is never truncated. Each conversation is a
    single value, so it must fit in one task's memory. See :func:`select_best_paths` for how ties,
    duplicate rows, missing ids and empty input are handled.
    """
    path_keys = ("conv_id", "branch")
    prior_turns = (
        Window.partitionBy(*path_keys)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    formatted_turn = concat("header", "text", lit(END_TURN))
    prior_bytes = coalesce(
        F.sum(octet_length(formatted_turn)).over(prior_turns), lit(0)
    )
    span = struct(
        (len(BEGIN) + prior_bytes + octet_length("header")).cast("int").alias("start"),
        octet_length("text").alias("length"),
    )
    return (
        select_best_paths(messages, branches)
        .withColumn("header", concat(lit(TURN), escape("role"), lit(TEXT)))
        .withColumn("text", escape("text"))
        .withColumn("span", when(col("role") == LOSS_ROLE, span))
        .groupBy(*path_keys, "branch_score")
        .agg(
            sort_array(
                collect_list(struct("turn", formatted_turn.alias("piece"), "span"))
            ).alias("turns")
        )
        .select(
            *path_keys,
            "branch_score",
            concat_ws("", lit(BEGIN), "turns.piece", lit(END)).alias("formatted"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into an array of ``role`` and ``text`` structs."""
    turn_pattern = f"(?s){re.escape(TURN)}(.*?){re.escape(END_TURN)}"
    return transform(
        regexp_extract_all(formatted, lit(turn_pattern), 1),
        lambda turn_body: struct(
            unescape(substring_index(turn_body, TEXT, 1)).alias("role"),
            unescape(substring_index(turn_body, TEXT, -1)).alias("text"),
        ),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text in ``loss_spans``."""

    def extract_spans(encoded: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: unescape(
                encoded.substr(span["start"] + 1, span["length"]).cast("string")
            ),
        )

    return concat_ws("", let(formatted.cast("binary"), extract_spans))


def audit_chats(chats: DataFrame) -> DataFrame:
    """Parse :func:`format_chats` output and report counts and hashes of its turns and loss text."""
    parsed_df = chats.select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        extract_loss_text(col("formatted"), col("loss_spans")).alias("learned"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed_df.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("learned").cast("bigint").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every logged conversation, with the loss mask over the assistant's turns."""
    return format_chats(
        turns_to_reply_trees(read_table(spark, data_dir, "conversations"))
    )
