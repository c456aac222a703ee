"""Batch processing of mixed request types, equivalent to serial execution in arrival order.

Dependencies between request types are acyclic. Contracts determine who qualifies for a role, roles
and deletes determine which people and records are removed, removals determine which payslips and
trips can be added, and trips determine which lots can be corrected. Each type is therefore validated
in bulk, in that order, and every row records the ``seq`` of the requests that added and removed it.
A row is visible to a request if ``added_by < seq < removed_by``.
"""
