"""tillroll: a retail lakehouse on Spark DataFrames.

Bronze tables take nightly customer, order and line changes through
idempotent upserts; silver models deduplicate and clean them; gold models
build the order fact, dimensions, customer summaries and metrics; a rule
suite grades every layer before gold is published.

Sub-packages:

- ``sources``: reading source tables, CSV landing files, seeds and
  checkpoints; versioned table writes.
- ``operators``: reusable DataFrame operators (latest row per key, merges,
  slowly changing dimensions, skew-safe running totals, top-k).
- ``functions``: column expressions (cleaning, dates, money, parsing).
- ``plans``: the models, metrics, rule suite and the nightly refresh.
- ``streaming``: Structured Streaming versions of the file and change feeds.
"""

__version__ = "0.1.0"
