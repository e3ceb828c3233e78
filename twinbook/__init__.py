"""twinbook: reconcile two sources that should report the same numbers, on Spark.

A typical case compares paged JSON from a seller-tools web API (the *tool side*)
with a warehouse table (the *db side*): decode and clean the records, restrict both
sides to a shared scope, sum them to a common grain, align them with one shuffle
and judge every key and metric against a tolerance.

Sub-packages:

* ``functions`` -- Column helpers (white space, exact numbers, verdicts, periods).
* ``sources``   -- landed API responses, shop rosters, table loading, sinks.
* ``operators`` -- DataFrame -> DataFrame operators (cleaning, scoping, warehouse
  rollups, the comparison itself, reports, tracker matching).
* ``plans``     -- case specifications and the runnable jobs built from them.
* ``streaming`` -- incremental landing of newly arrived response files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
