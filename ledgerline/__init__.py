"""ledgerline: an incremental CRM warehouse built from Spark DataFrame operators.

Raw customer, plan, subscription and payment records are checked by data-quality
rules that feed a persistent issue log, validated and deduplicated into a clean
layer, shaped into a Kimball star (type 1 plan and type 2 customer dimensions,
subscription and payment facts) and summarised in a monthly sales-performance mart.
Each load run reads only the rows that landed since the last completed run and
publishes all of its outputs together or not at all.
"""

__all__ = ["schemas", "session"]
