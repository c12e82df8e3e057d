"""Preparation of training text and vectors at scale: search, filtering, near-copies, privacy, mixing, packing.

Every operator takes DataFrames and column names and reads only the columns it names, so further columns
and their names never matter.  ``dealerpulse.llm.queries`` applies each operator to whole tables.
"""
