"""Readers and writers: raw tables, landed API payloads, delimited text,
layer tables with lineage, exports and the write audit."""
