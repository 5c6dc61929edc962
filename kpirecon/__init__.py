"""kpirecon: operational KPIs and scorecard reconciliation on Spark.

The library computes supply-chain KPIs (on-time launch, schedule attainment,
batch performance, issue and stock-out counts, supplier OTIF, safety) from
fact tables, reads the figures a scorecard reports from captured widget text,
and reconciles the two within a tolerance. Every step is a DataFrame
transformation that Spark plans and distributes; time and mappings are always
arguments.
"""

__all__ = ["session"]
