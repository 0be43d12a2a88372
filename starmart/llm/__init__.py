"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function over DataFrames with its own general interface,
and a job of ``(spark, source_dir)`` that applies it to a whole table.  Nothing outside this
package imports it.
"""
