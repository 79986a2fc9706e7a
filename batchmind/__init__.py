"""batchmind: batch model inference over text and image tables on Spark.

The package turns tables of customer feedback, chat requests and receipt
images into model prompts, calls pluggable model backends once per row from
Arrow-batched Python workers, and turns the replies and detections into
columns, counts, crops and archives with native Spark expressions.
"""

__version__ = "0.1.0"
