"""Batch jobs that process a table of requests and publish the updated tables.

Each ``plan_`` function computes ``Changes`` from a ``Dataset`` without writing anything; the
corresponding job publishes them. The ``outcomes`` table records the result of each request.
"""
