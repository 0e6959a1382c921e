"""reviewlens: sentiment analytics and text classification on Spark.

The library cleans labelled review text, profiles it, turns it into hashed
term-frequency, TF-IDF and word-embedding feature tables, tunes and compares
eight MLlib classifiers, and keeps feature tables and models in any storage
Spark can reach.  Every step is a DataFrame or MLlib stage, so Catalyst plans
and distributes the work.
"""

__version__ = "0.1.0"
