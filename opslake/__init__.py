"""opslake: change-data lakehouse jobs on Spark.

Row changes of an operations-monitoring database arrive as JSON change
messages. opslake decodes them into current (bronze) tables, validates them
into a silver layer, maintains gold marts with as-of joins and exact decimal
arithmetic, publishes mart changes as keyed upserts, and answers regional
questions, with the same DataFrame code in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
