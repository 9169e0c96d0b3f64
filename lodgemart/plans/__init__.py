"""End-to-end jobs and queries. Each takes a session and a warehouse folder and returns a DataFrame.

Jobs that write data also take an ``output`` folder; see ``lodgemart.warehouse.Warehouse``.
The ``.sql`` file next to a query is an independent reference implementation used by the tests.
"""
