"""Reading score text: sentinels, numbers and invalid values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score texts a scorecard shows in place of a number.
SENTINELS = ["TBD", "NA", "No Data", "N/A"]

_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def number_text(raw: Column) -> Column:
    """The text before the first ``%`` (all of it when there is none),
    trimmed of spaces."""
    return F.trim(F.substring_index(raw, "%", 1))


def score_kind(raw: Column) -> Column:
    """``sentinel``, ``number`` or ``invalid``."""
    return (
        F.when(raw.isin(*SENTINELS), F.lit("sentinel"))
        .when(number_text(raw).rlike(_NUMERAL), F.lit("number"))
        .otherwise(F.lit("invalid"))
    )


def score_value(raw: Column) -> Column:
    """The numeric value of a number score as decimal(38,6), else NULL."""
    text = number_text(raw)
    return F.when(
        ~raw.isin(*SENTINELS) & text.rlike(_NUMERAL), text.try_cast("decimal(38,6)")
    )


def parsed_score(raw: Column) -> Column:
    """A struct of kind, sentinel, value and has_fraction for one raw text."""
    kind = score_kind(raw)
    return F.struct(
        kind.alias("kind"),
        F.when(kind == "sentinel", raw).alias("sentinel"),
        score_value(raw).alias("value"),
        raw.contains(".").alias("has_fraction"),
    )
