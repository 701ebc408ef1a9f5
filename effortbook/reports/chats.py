"""Session list for the analytics assistant."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from effortbook.functions.sql import aliased_columns

TITLE_LENGTH = 36


def get_latest_sessions(messages: DataFrame, count: int = 30) -> DataFrame:
    """Return the sessions with the highest IDs, each titled with its first user message.

    Sessions are selected by ID first to avoid shuffling the message text of other sessions.
    """
    latest_ids = (
        messages.select("conv_id").distinct().orderBy(desc("conv_id")).limit(count)
    )
    first_question = "min(struct(turn IS NULL, turn, text)) FILTER (WHERE role = 'user' AND text IS NOT NULL)"
    return (
        messages.join(broadcast(latest_ids), "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(*aliased_columns(opening=first_question, messages="count(*)"))
        .selectExpr(
            "conv_id",
            f"""IF(length(opening.text) > {TITLE_LENGTH},
                   concat(left(opening.text, {TITLE_LENGTH}), '…'), opening.text) AS title""",
            "messages",
        )
    )
