"""moodlens: sentiment scoring and text classification on Spark DataFrames and streams.

The package is organised by role:

- ``functions``: Column builders (text validation, sentence splitting, tokens,
  lexicon scores, label names) that work the same on tables and streams.
- ``operators``: DataFrame-to-DataFrame steps built from those columns
  (deduplication, scoring, keyword matching, metrics, features, classifiers).
- ``sources``: readers and writers (CSV, post and topic streams, report and
  table sinks).
- ``streaming``: Structured Streaming jobs (scoring, indexing, upserts,
  windowed counts).
- ``plans``: whole batch jobs (training report, backfill).
"""

__version__ = "0.1.0"
