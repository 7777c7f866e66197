"""Cell embeddings by random projection of the co-occurrence graph (FastRP; Chen et al., 2019).

Each cell's vector is initialised randomly, then repeatedly replaced by the weighted mean over the cells it
co-occurs with in trips. Each iteration is one join and one aggregation, so no machine holds all vectors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hextrail.functions.arrays import explode_with_position, element_at_offset
from hextrail.functions.draws import DEFAULT_SEED, hash_to_fraction, seeded_hash, rehash
from hextrail.functions.tokens import is_cell_id
from hextrail.operators.joins import explode_settings
from hextrail.scratch import checkpoint


def train_embeddings(
    examples: DataFrame,
    dim: int = 32,
    window: int = 2,
    n_iterations: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return an L2-normalised ``embedding`` and the ``n_tokens`` count for each cell id that occurs in ``ids``."""
    cooccurrences = checkpoint(
        explode_settings(
            examples.select("ids", explode_with_position("ids", "token_id")),
            "offset",
            range(window + 1),
        )
        .withColumn("near_id", element_at_offset("ids", F.col("offset")))
        .filter(is_cell_id("token_id") & is_cell_id("near_id"))
        .groupBy(
            F.least("token_id", "near_id").alias("token_id"),
            F.greatest("token_id", "near_id").alias("near_id"),
        )
        .agg(
            F.count("*").alias("n"), F.count_if(F.col("offset") == 0).alias("n_tokens")
        )
    )
    is_self_loop = F.col("token_id") == F.col("near_id")
    cells = cooccurrences.filter(is_self_loop).select("token_id", "n_tokens")
    # The square root keeps long waits and main roads from dominating a cell's other co-occurrences.
    edges = cooccurrences.select("token_id", "near_id", F.sqrt("n").alias("weight"))
    edges = edges.unionByName(
        edges.filter(~is_self_loop).toDF("near_id", "token_id", "weight")
    )

    cell_hash = seeded_hash(seed, "embedding", "token_id")
    noise = F.transform(
        F.sequence(F.lit(1), F.lit(dim)),
        lambda axis: hash_to_fraction(rehash(cell_hash, axis)) - 0.5,
    )
    vectors = cells.select("token_id", noise.alias("embedding"))
    weighted_sum = F.array(
        *(F.expr(f"sum(weight * embedding[{axis}])") for axis in range(dim))
    )
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x))
    for _ in range(n_iterations):
        vectors = (
            edges.join(vectors.withColumnRenamed("token_id", "near_id"), "near_id")
            .groupBy("token_id")
            .agg(weighted_sum.alias("embedding"))
            .withColumn(
                "embedding",
                F.zip_with("embedding", F.array_repeat(norm, dim), F.try_divide),
            )
        )
    return cells.join(vectors, "token_id")
