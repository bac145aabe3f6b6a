"""Convert chat turns into training examples for sequence packing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.packing import span
from forecourt.operators.ranking import with_row_number


def build_conversation_examples(
    turns: DataFrame, trained_role: str = "assistant", max_turns: int = 256
) -> DataFrame:
    """Group turns into rows of ``example`` (``conv_id``, ``part``) and ordered per-turn ``spans``.

    ``turns`` must have the columns ``conv_id``, ``turn``, ``role`` and ``text``. Only turns from
    ``trained_role`` contribute to the loss. Conversations longer than ``max_turns`` are split into
    parts, so a long conversation is never collected into a single row.

    Null turn numbers sort first, and ties are broken by role and text. Duplicate rows are kept,
    null text is treated as empty, and turns with a null role are masked from the loss. Turns with
    a null ``conv_id`` form one conversation. Empty input yields empty output, and other columns
    are ignored.
    """
    if max_turns < 1:
        raise ValueError("an example must hold at least one turn")
    keyed_df = turns.select(
        F.struct("conv_id").alias("conversation"), "turn", "role", "text"
    )
    numbered_df = with_row_number(
        keyed_df, ["conversation"], ["turn", "role", "text"], "number"
    )
    part = F.expr(f"(number - 1) div {max_turns}").alias("part")
    turn = F.struct("number", span("text", F.col("role") == trained_role).alias("span"))
    return numbered_df.groupBy(
        F.struct("conversation.conv_id", part).alias("example")
    ).agg(F.sort_array(F.collect_list(turn))["span"].alias("spans"))
