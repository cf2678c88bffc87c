"""rankforge: a Spark-native learning-to-rank engine.

It cleans judged (query, document) pairs, fits corpus statistics, computes
BM25, text-match, engagement and document-quality features, scores pairs
with tree ensembles, trains LambdaMART on the cluster, re-ranks live
candidates and compares rankers with NDCG, MAP, MRR, precision and recall.
Every job is a DataFrame plan; nothing large passes through the driver.
"""

__version__ = "0.1.0"
