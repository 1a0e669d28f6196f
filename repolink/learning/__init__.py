"""Models trained on existing data to handle cases that the rule-based logic gets wrong.

Every model is a table of counts. It is trained in a single aggregation, is deterministic on any
cluster, and is saved and loaded like any other table.
"""
