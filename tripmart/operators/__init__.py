"""Reusable DataFrame operators the jobs are built from.

- ``conform``: map a feed's rows to the unified layout, tag lineage, union feeds
- ``bags``: whole-row multiset arithmetic (copies, change sets, applying them, equality)
- ``ranking``: per-group top-n and arg-max on structs
- ``records``: rows of one key and the newest records with a tie-break
- ``sequence``: the next row in order within a key, spread over (key, bucket) groups
"""
