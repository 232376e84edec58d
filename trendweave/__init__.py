"""trendweave: a Spark engine that turns forum posts into a keyword co-occurrence graph.

Posts arrive as JSON messages. Their titles give keywords, their comments give a
sentiment score, and the keywords of one post become linked in an undirected
graph.  The package keeps the mention store, keyword counts and pair counts,
materialises the graph of the most mentioned keywords, expires old mentions,
and answers the neighbourhood, search and filter questions a client asks of the
graph.  Every step is a DataFrame transformation, so the same code runs in
batch jobs and inside Structured Streaming micro-batches.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
