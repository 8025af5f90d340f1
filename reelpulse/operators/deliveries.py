"""Validate manually maintained mailing lists and join recipients to their digest messages. Nothing is sent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.text import WHITESPACE_PATTERN, strip
from reelpulse.operators.joins import lookup_join

# Requires no whitespace, exactly one @, a non-empty local part, and a dot that is neither first nor last in the domain.
_EMAIL_PATTERN = rf"\A[^@{WHITESPACE_PATTERN}]++@[^@{WHITESPACE_PATTERN}][^@.{WHITESPACE_PATTERN}]*+\.[^@{WHITESPACE_PATTERN}]++\z"

_MESSAGE_COLUMNS = ("report_date", "document_id", "subject", "body")


def parse_recipients(mailing_lists: DataFrame) -> DataFrame:
    """Return one row per list and distinct ``address``, with ``valid`` and ``list_valid`` flags."""
    addresses = F.array_distinct(
        F.transform(F.expr("split(coalesce(addresses, ''), ',')"), strip)
    )
    parsed = mailing_lists.dropDuplicates(["list_id"]).select(
        "list_id", "niche", addresses.alias("pieces")
    )
    validated = parsed.withColumn(
        "list_valid", F.forall("pieces", lambda address: address.rlike(_EMAIL_PATTERN))
    )
    return validated.selectExpr(
        "list_id", "explode(pieces) AS address", "niche", "list_valid"
    ).withColumn("valid", F.col("address").rlike(_EMAIL_PATTERN))


def deliveries(mailing_lists: DataFrame, messages: DataFrame) -> DataFrame:
    """Assign each recipient a ``status``: ``invalid``, ``no_report``, ``held`` or ``ready``.

    Only ``held`` and ``ready`` rows include the message. One invalid address puts its whole list on
    hold, since the list may be corrupted.
    """
    status = """CASE WHEN NOT valid THEN 'invalid' WHEN document_id IS NULL THEN 'no_report'
                     WHEN NOT list_valid THEN 'held' ELSE 'ready' END AS status"""
    return lookup_join(
        parse_recipients(mailing_lists),
        messages.filter("niche IS NOT NULL"),
        ["niche"],
        "left",
    ).selectExpr(
        "list_id",
        "address",
        "niche",
        status,
        *(f"IF(valid, {name}, NULL) AS {name}" for name in _MESSAGE_COLUMNS),
    )
