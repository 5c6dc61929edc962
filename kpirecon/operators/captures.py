"""Turning captured widget text into long score rows.

Each widget shape is parsed with array and higher-order functions inside one
projection: no Python, no shuffle. Only the latest capture of each widget is
read. A row's widget kind picks its parser, so all kinds take a single scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpirecon.operators.revisions import latest_per_key

SCORE_COLUMNS = ["capture_id", "source", "kpi", "period", "scope", "category", "horizon", "raw"]
SCORE_KEY = ["source", "kpi", "period", "scope", "category", "horizon"]
WIDGET_KEY = ["source", "kpi", "period", "widget", "title", "scope", "category", "horizon"]

# Category given to a card or payload that has no per-category scores.
NOT_AVAILABLE = "L2 Not Available"
NO_DATA_LINE = "No scorecard data available"

# Labels read from the two kinds of dashboard offset card.
REGION_LABELS = ["WW", "NA", "EMEA", "APAC", "LATAM"]
FAILURE_MODE_LABELS = ["Materials", "Capacity", "Quality", "Planning", "Logistics"]
REGION_TITLE = "OTIF by Region"
FAILURE_MODES_PREFIX = "Failure Modes "


def latest_captures(captures: DataFrame) -> DataFrame:
    """Per widget (source, kpi, period, widget, title, scope, category and
    horizon, NULLs equal), the capture with the greatest captured_at, then
    the greatest capture_id. Older or repeated captures never mix in."""
    return latest_per_key(
        captures, WIDGET_KEY, [F.col("captured_at").desc(), F.col("capture_id").desc()]
    )


def _both_horizons(entries: str, kpi: str, scope: str) -> str:
    """SQL for two score rows, YTD and month, of each (category, ytd, mtd) entry."""
    row = "named_struct('kpi', {0}, 'scope', {1}, 'category', e.category, 'horizon', '{2}', 'raw', e.{3})"
    return f"""flatten(transform({entries}, e -> array(
        {row.format(kpi, scope, "YTD", "ytd")}, {row.format(kpi, scope, "MTD", "mtd")})))"""


def _marker_scores() -> str:
    # ``transform(array(x), v -> ...)[0]`` binds x once per row as v, so the
    # split lines and the 6MT positions are computed once instead of being
    # re-derived at every array access inside the lambdas.
    entries = f"""transform(array(filter(split(content, '\\n'), x -> x != '' AND x != '\\t')), lines ->
      CASE WHEN array_contains(lines, '{NO_DATA_LINE}')
      THEN array(named_struct('category', '{NOT_AVAILABLE}', 'ytd', 'No Data', 'mtd', 'No Data'))
      ELSE transform(array(filter(sequence(0, greatest(size(lines) - 1, 0)),
                                  i -> i < size(lines) AND lines[i] = '6MT')), sixes ->
        transform(array(filter(transform(filter(sixes, s -> s > 0), s ->
            transform(array(slice(lines, s + 2,
                                  greatest(coalesce(array_min(filter(sixes, t -> t > s)), size(lines)) - s - 1, 0))),
                      seg -> named_struct(
                        'pos', s,
                        'category', lines[s - 1],
                        'ytd', CASE WHEN array_position(seg, 'YTD') > 0
                                    THEN get(lines, s + CAST(array_position(seg, 'YTD') AS INT) + 1) END,
                        'mtd', CASE WHEN array_position(seg, 'CMonth') > 0
                                    THEN get(lines, s + CAST(array_position(seg, 'CMonth') AS INT) + 1) END))[0]),
          e -> e.ytd IS NOT NULL AND e.mtd IS NOT NULL)), complete ->
          transform(filter(complete, e -> NOT exists(complete, f -> f.category = e.category AND f.pos > e.pos)),
                    e -> named_struct('category', e.category, 'ytd', e.ytd, 'mtd', e.mtd)))[0])[0]
      END)[0]"""
    return _both_horizons(entries, "kpi", "''")


def _offset_scores() -> str:
    region = "array(" + ", ".join(f"'{x}'" for x in REGION_LABELS) + ")"
    modes = "array(" + ", ".join(f"'{x}'" for x in FAILURE_MODE_LABELS) + ")"
    labels = f"""CASE WHEN title = '{REGION_TITLE}' THEN {region}
                      WHEN startswith(title, '{FAILURE_MODES_PREFIX}') THEN {modes} END"""
    entries = f"""transform(array(split(content, '\\n')), lines -> transform(
        filter(transform({labels}, l -> named_struct('label', l, 'pos', array_position(lines, l))), x -> x.pos > 0),
        x -> named_struct('category', x.label, 'ytd', get(lines, x.pos + 1), 'mtd', get(lines, x.pos + 2))))[0]"""
    scope = f"CASE WHEN title = '{REGION_TITLE}' THEN '' ELSE substring_index(title, ' ', -1) END"
    return f"filter({_both_horizons(entries, 'kpi', scope)}, r -> r.raw IS NOT NULL)"


def _tile_scores() -> str:
    return """array(named_struct('kpi', kpi, 'scope', coalesce(scope, ''), 'category', category, 'horizon', horizon,
                                 'raw', substring_index(content, '\\n', 1)))"""


def _payload_scores() -> str:
    last = "filter({0}, (e, i) -> NOT exists(slice({0}, i + 2, size({0})), x -> x.key = e.key))"
    pair = "named_struct('category', {0}, 'ytd', get(from_json({1}, 'array<string>'), 0), 'mtd', get(from_json({1}, 'array<string>'), 1))"
    entries = f"""transform(array(CASE WHEN startswith(k.value, '{{') THEN map_entries(from_json(k.value, 'map<string,string>')) END), sets ->
        CASE WHEN sets IS NOT NULL
             THEN transform(filter({last.format("sets")}, e -> startswith(e.value, '[')), e -> {pair.format("e.key", "e.value")})
             WHEN startswith(k.value, '[') THEN array({pair.format(f"'{NOT_AVAILABLE}'", "k.value")})
             ELSE array() END)[0]"""
    rows = _both_horizons(entries, "get(split(k.key, ':', 2), 1)", "get(split(k.key, ':', 2), 0)")
    # Inside a list, text after the object makes the whole list invalid.
    return f"""transform(array(from_json(concat('[', content, ']'), 'array<map<string,string>>')), read ->
        transform(array(CASE WHEN size(read) = 1 THEN map_entries(read[0]) END), keys ->
            flatten(transform({last.format("keys")}, k -> {rows})))[0])[0]"""


def _widget_scores() -> str:
    return f"""CASE widget
        WHEN 'marker_card' THEN {_marker_scores()}
        WHEN 'offset_card' THEN {_offset_scores()}
        WHEN 'tile' THEN {_tile_scores()}
        WHEN 'payload' THEN {_payload_scores()} END"""


def _score_rows(latest: DataFrame, scores: str) -> DataFrame:
    return latest.select("capture_id", "captured_at", "source", "period", F.expr(f"inline({scores})")).select(
        "capture_id", "captured_at", "source", "kpi", "period", "scope", "category", "horizon", "raw"
    )


def extract_marker_cards(latest: DataFrame) -> DataFrame:
    """Scorecard marker cards.

    Lines that are empty or a lone tab are dropped. Each ``6MT`` line with a
    line before it opens an entry named by that line; the entry runs to the
    next ``6MT``. Its YTD value is the line after its first ``YTD`` line and
    its month value the line after its first ``CMonth`` line; entries missing
    either are dropped, and a repeated category keeps its later entry. A card
    showing ``No scorecard data available`` gives ``No Data`` for both.
    """
    return _score_rows(latest.filter(F.col("widget") == "marker_card"), _marker_scores())


def extract_offset_cards(latest: DataFrame) -> DataFrame:
    """Dashboard cards where a label's YTD value sits two lines below it and
    its month value three lines below. Blank lines count. ``OTIF by Region``
    reads the regional labels; ``Failure Modes X`` reads the failure modes
    with scope X (the title's last word)."""
    return _score_rows(latest.filter(F.col("widget") == "offset_card"), _offset_scores())


def extract_tiles(latest: DataFrame) -> DataFrame:
    """Single-value tiles: the value is the text's first line, untrimmed."""
    return _score_rows(latest.filter(F.col("widget") == "tile"), _tile_scores())


def flatten_payloads(latest: DataFrame) -> DataFrame:
    """Nested JSON score sets ``{"scope:kpi": {category: [ytd, month]}}``.

    The key splits at its first colon into scope and KPI. A list in place of
    the category map gives one ``L2 Not Available`` category. Text that is
    not one JSON object gives no rows, and a category without a list gives none.
    Repeated JSON keys keep their last value.
    """
    return _score_rows(latest.filter(F.col("widget") == "payload"), _payload_scores())


def materialized_scores(captures: DataFrame) -> DataFrame:
    """``capture_scores`` written once to the shared checkpoint folder.

    Jobs that read the score rows in several branches (reported side,
    safety labels, drift) reuse the stored rows instead of re-parsing every
    widget per branch, and a lost executor re-reads them rather than
    recomputing the parse.
    """
    from kpirecon.session import reliable_checkpoint

    return reliable_checkpoint(capture_scores(captures))


def capture_scores(captures: DataFrame) -> DataFrame:
    """Canonical long score rows from every widget kind, in one pass over the captures.

    One row per (source, kpi, period, scope, category, horizon); should two
    widgets yield the same key, the newer capture wins.
    """
    rows = _score_rows(latest_captures(captures), _widget_scores())
    return latest_per_key(
        rows, SCORE_KEY, [F.col("captured_at").desc(), F.col("capture_id").desc()]
    ).select(*SCORE_COLUMNS)


def score_history(captures: DataFrame) -> DataFrame:
    """How long each displayed score text stood, over every capture.

    The captures of one widget follow each other by captured_at, then
    capture_id. A text stands from the capture that first shows it until the
    next capture of that widget that shows another text or lacks the score; a
    text that comes back starts a new span. NULL texts are equal. ``valid_to``
    is NULL while the text still stands. Widgets showing the same score keep
    spans of their own.

    Captures are numbered before they are parsed, so a gap in a score's numbers
    tells that a capture lacked it.
    """
    in_order = Window.partitionBy(*WIDGET_KEY).orderBy("captured_at", "capture_id")
    numbered = captures.select(
        "*",
        F.struct(*WIDGET_KEY).alias("shown_by"),
        F.row_number().over(in_order).alias("number"),
        F.lead("captured_at").over(in_order).alias("next_at"),
    )
    shown = numbered.select("shown_by", "number", "next_at", "capture_id", "captured_at", "source", "period",
                            F.expr(f"inline({_widget_scores()})"))
    score = ["shown_by", *SCORE_KEY]
    of_score = Window.partitionBy(*score).orderBy("number")
    goes_on = (F.lag("number").over(of_score) == F.col("number") - 1) & F.lag("raw").over(of_score).eqNullSafe(F.col("raw"))
    spans = shown.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("span", F.sum("starts").over(of_score))
    return spans.groupBy(*score, "span").agg(
        F.min_by("capture_id", "number").alias("first_capture_id"),
        F.first("raw").alias("raw"),
        F.min("captured_at").alias("valid_from"),
        F.max_by("next_at", "number").alias("valid_to"),
        F.count(F.lit(1)).alias("captures"),
    ).select(*SCORE_KEY, "first_capture_id", "raw", "valid_from", "valid_to", "captures")
