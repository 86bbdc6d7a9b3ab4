"""rentwise: customer affinity, recommendations and campaign assembly on Spark.

From a film-rental history and its catalogue the library finds each customer's
favourite categories and actor, compares them with their peers, picks popular
films they have not seen and assembles one wide campaign row per customer.  It
also audits the joins behind those results (orphan keys, lost rows, fan-out),
cleans the rental feed (latest versions, quarantine, incremental merge) and keeps
the main aggregates current from a rental stream.

Every operator is a DataFrame-to-DataFrame transformation built from native
Spark expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
