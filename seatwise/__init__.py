"""Election analytics on Spark.

Tallies individual first (candidate) and second (party) votes, finds district
winners, apportions seats by the Sainte-Lague method with an entry threshold,
overhang and levelling seats, names the elected members, reports per district
and takes in token-authorised ballots in batch or as a stream.

Every operator is a function from DataFrames to a DataFrame; only the loaders,
the stores and the stream runners write anything.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
