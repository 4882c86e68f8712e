"""Lexicon-based sentiment and emotion analysis of text corpora on Spark.

The package turns a corpus (a manifest of books plus the lines of their text
files) and three lexicons (binary, weighted and emotion) into the analyses of
a sentiment-reading app, for every document at once:

* ``sources``   - typed readers and writers for inputs and stores
* ``functions`` - column expressions: tokenizer, tone labels, emotion labels
* ``operators`` - DataFrame-in, DataFrame-out analysis steps
* ``plans``     - reusable multi-step plans (ordered numbering, joins, reports)
* ``streaming`` - Structured Streaming versions of the incremental jobs
* ``jobs``      - end-to-end jobs that read a folder of tables
"""

__version__ = "0.1.0"
