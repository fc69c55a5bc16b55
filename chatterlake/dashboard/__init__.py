"""Dashboard datasets.

Report functions accept `by`, a sequence of extra grouping columns. Grouping by `filter_id` computes a report
for all saved filters in one pass.
"""
