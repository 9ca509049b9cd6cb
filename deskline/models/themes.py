"""Find recurring themes in unclassified tickets and propose new categories and classification rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    concat_ws,
    count,
    explode_outer,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    struct,
    when,
    zeroifnull,
)

# Spanish stop words of four or more letters. Shorter words are never treated as content words.
_STOP_WORDS = """
    ante antes aquí como cual cuando desde donde ella ellos entre esta este esto está están hasta nada
    nuestra nuestro otra otro para pero porque quien quién sobre también unas unos
""".split()
_CONTENT_WORD_PATTERN = (
    rf"(?=\p{{L}}{{4}})(?!(?:{'|'.join(_STOP_WORDS)})(?!\p{{L}}))\p{{L}}++"
)
# A phrase is up to five consecutive content words, optionally joined by 'de' or 'del'. Longer runs are split.
_PHRASE_PATTERN = (
    rf"(?<!\p{{L}}){_CONTENT_WORD_PATTERN}(?: (?:del? )?{_CONTENT_WORD_PATTERN}){{0,4}}"
)
_ALL_TICKETS_KEY = ""

MIN_TICKETS = 3
MIN_SHARE = 0.005
MIN_LIFT = 2.0
MIN_CONFIDENCE = 0.6


def extract_key_phrases(text: Column) -> Column:
    """Extract distinct key phrases from the full text (based on Rose et al., 2010, "Automatic keyword extraction")."""
    return array_distinct(regexp_extract_all(lower(text), lit(_PHRASE_PATTERN), 0))


def count_phrases(tickets: DataFrame, unclassified_label: str) -> DataFrame:
    """Count the unclassified and classified tickets containing each phrase, and find its most frequent class.

    The empty phrase is a sentinel added to every ticket, so the same pass also computes the totals.
    """
    phrases = array_append(
        extract_key_phrases(concat_ws("\n", "name", "content")), _ALL_TICKETS_KEY
    )
    is_unclassified = col("categoria") == unclassified_label
    ticket_count = col("tickets")
    return (
        tickets.select("id", "categoria", explode_outer(phrases).alias("theme"))
        .groupBy("theme", "categoria")
        .agg(count("*").alias("tickets"), F.min("id").alias("example_id"))
        .groupBy("theme")
        .agg(
            F.sum(when(is_unclassified, ticket_count)).alias("n_tickets"),
            F.min(when(is_unclassified, col("example_id"))).alias("example_id"),
            zeroifnull(F.sum(when(~is_unclassified, ticket_count))).alias(
                "n_classified"
            ),
            F.max(when(~is_unclassified, struct(ticket_count, "categoria"))).alias(
                "leading"
            ),
        )
        .filter(isnotnull("n_tickets"))
    )


def propose_themes(
    counts: DataFrame,
    min_tickets: int = MIN_TICKETS,
    min_share: float = MIN_SHARE,
    min_lift: float = MIN_LIFT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the frequent, informative phrases in unclassified tickets, each with a proposed action.

    ``lift`` is the phrase's rate in unclassified tickets divided by its rate in classified ones. High
    lift indicates a topic that no class covers, giving 'new_category'. Otherwise, if most classified
    tickets with the phrase share one class, the proposal is a 'new_rule' routing it to ``suggested_class``.
    Greetings and other boilerplate meet neither threshold.
    """
    totals = counts.filter(col("theme") == _ALL_TICKETS_KEY)
    n_tickets = col("n_tickets")
    n_classified = col("n_classified")
    share = n_tickets / totals.agg(F.max(n_tickets)).scalar()
    # Add-one smoothing keeps the lift finite for phrases that appear in no classified ticket.
    classified_share = (n_classified + 1) / (
        totals.agg(F.max(n_classified)).scalar() + 1
    )
    is_new_topic = col("lift") >= min_lift
    is_routable = col("confidence") >= min_confidence
    return (
        counts.filter((col("theme") != _ALL_TICKETS_KEY) & (n_tickets >= min_tickets))
        .withColumns(
            {"share": share, "confidence": col("leading.tickets") / (n_classified + 1)}
        )
        .withColumn("lift", col("share") / classified_share)
        .filter((col("share") >= min_share) & (is_new_topic | is_routable))
        .select(
            "theme",
            n_tickets,
            "share",
            "lift",
            when(is_new_topic, "new_category").otherwise("new_rule").alias("proposal"),
            when(~is_new_topic, col("leading.categoria")).alias("suggested_class"),
            when(~is_new_topic, col("confidence")).alias("confidence"),
            "example_id",
        )
    )
