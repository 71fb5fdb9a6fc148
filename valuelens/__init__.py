"""valuelens: customer-value analytics on Spark.

Raw retail invoice lines go in; cleaned facts, recency/frequency/monetary
features, cohort curves, purchase-token sequences, probabilistic lifetime
value, causal uplift, stacked value scores, segments, cold-start priors,
explanations and look-alike search come out.  Every operator is a lazy
DataFrame -> DataFrame function; jobs in ``valuelens.plans`` wire them to
Parquet tables.
"""

__all__ = ["session"]
