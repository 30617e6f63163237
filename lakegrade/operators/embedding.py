"""Text encoders. An encoder takes a DataFrame and the name of a text column, and adds an `embedding` column."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    lit,
    sha2,
    size,
    struct,
    to_json,
    when,
)

from lakegrade.functions.text import strip, words
from lakegrade.operators.frames import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS
from lakegrade.operators.matrices import to_lists, to_matrix
from lakegrade.operators.skew import apply_per_distinct_value

Encoder = Callable[[DataFrame, str], DataFrame]


class TokenVectorEncoder:
    """Embeds text as the sum of its token vectors and adds `n_tokens`, the number of in-vocabulary tokens.

    Text with no in-vocabulary tokens gets a null embedding. A vocabulary within the broadcast limits is broadcast to
    avoid shuffling the text; a larger one is joined on the token.
    """

    def __init__(
        self, token_vectors: DataFrame, max_broadcast_tokens: int = MAX_BROADCAST_ROWS
    ):
        self._table = token_vectors.select("token", "vector")
        stats = self._table.agg(
            count("*").alias("tokens"), F.max(size("vector")).alias("width")
        ).first()
        self._width = stats.width or 0
        self._shipped = None
        if (
            stats.tokens <= max_broadcast_tokens
            and 4 * stats.tokens * self._width <= MAX_BROADCAST_BYTES
        ):
            weights = self._table.toArrow()
            vocabulary = (
                weights["token"].combine_chunks(),
                to_matrix(weights["vector"]),
            )
            self._shipped = token_vectors.sparkSession.sparkContext.broadcast(
                vocabulary
            )

    def __call__(self, df: DataFrame, text: str) -> DataFrame:
        return self._by_lookup(df, text) if self._shipped else self._by_join(df, text)

    def _by_lookup(self, df: DataFrame, text: str) -> DataFrame:
        broadcast_vocabulary = self._shipped

        @arrow_udf("n_tokens int, embedding array<float>")
        def encode(token_lists: pa.Array) -> pa.Array:
            return _sum_word_vectors(token_lists, *broadcast_vocabulary.value)

        return (
            df.withColumn("_encoded", encode(words(col(text))))
            .select("*", "_encoded.*")
            .drop("_encoded")
        )

    def _by_join(self, df: DataFrame, text: str) -> DataFrame:
        keyed = df.withColumn("_row", sha2(to_json(struct("*")), 256))
        tokens = (
            keyed.select("_row", text)
            .distinct()
            .select("_row", explode(words(col(text))).alias("token"))
        )
        matched_tokens = apply_per_distinct_value(
            tokens,
            "token",
            "_row",
            lambda distinct_tokens: distinct_tokens.join(self._table, "token"),
        )
        vector_sum = array(
            *[F.sum(col("vector")[i]).cast("float") for i in range(self._width)]
        )
        embeddings = matched_tokens.groupBy("_row").agg(
            count("*").cast("int").alias("n_tokens"), vector_sum.alias("embedding")
        )
        return (
            keyed.join(embeddings, "_row", "left").fillna({"n_tokens": 0}).drop("_row")
        )


def _sum_word_vectors(
    token_lists: pa.Array, vocabulary: pa.Array, vectors: np.ndarray
) -> pa.Array:
    token_ids = pc.index_in(pc.list_flatten(token_lists), vocabulary)
    row_indices = (
        pc.list_parent_indices(token_lists).filter(token_ids.is_valid()).to_numpy()
    )
    counts = np.bincount(row_indices, minlength=len(token_lists))
    sums = np.zeros((len(token_lists), vectors.shape[1]), dtype=np.float32)
    valid_ids = token_ids.drop_null().to_numpy().astype(np.intp)
    offsets = (np.cumsum(counts) - counts)[counts > 0]
    # Sum one dimension at a time to avoid copying a full vector for every token in the batch.
    for dim_sums, dim_weights in zip(sums.T, vectors.T):
        dim_sums[counts > 0] = np.add.reduceat(
            dim_weights.astype(np.float64).take(valid_ids), offsets
        )
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int32()), to_lists(sums, missing=counts == 0)],
        ["n_tokens", "embedding"],
    )


class SentenceModel(Protocol):
    """Interface for sentence embedding models, compatible with the sentence-transformers package."""

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        """Return one embedding vector per text."""


def make_sentence_encoder(
    load_model: Callable[[], SentenceModel], batch_size: int = 256
) -> Encoder:
    """Create an encoder that loads the model once per task and encodes in batches. Blank text gets a null embedding."""

    @arrow_udf("array<float>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            (
                texts,
                valid_mask,
            ) = batch.drop_null().to_pylist(), batch.is_valid().to_numpy(
                zero_copy_only=False
            )
            chunks = [
                model.encode(texts[start : start + batch_size])
                for start in range(0, len(texts), batch_size)
            ]
            encoded = np.vstack(chunks) if chunks else np.zeros((0, 0))
            vectors = np.zeros((len(batch), encoded.shape[1]), dtype=np.float32)
            vectors[valid_mask] = encoded
            yield to_lists(vectors, missing=~valid_mask)

    def with_embedding(df: DataFrame, text: str) -> DataFrame:
        return df.withColumn(
            "embedding", encode(when(strip(col(text)) != "", col(text)))
        )

    return with_embedding


def fit_tf_idf_encoder(
    corpus: DataFrame, text: str, num_features: int = 384
) -> Encoder:
    """Fit an encoder on `corpus` that produces L2-normalised hashed TF-IDF vectors, without pretrained weights.

    Texts in any language are similar if they share rare tokens. Text with no tokens gets a null embedding.
    """

    def with_term_frequencies(df: DataFrame, column: str) -> DataFrame:
        hashing_tf = HashingTF(
            inputCol="_words", outputCol="_counts", numFeatures=num_features
        )
        return hashing_tf.transform(df.withColumn("_words", words(col(column))))

    # Add an empty document so that an empty corpus can be fitted and terms found in every document get a non-zero IDF.
    documents = corpus.select(text).union(corpus.sparkSession.range(1).select(lit("")))
    idf_model = IDF(inputCol="_counts", outputCol="_weights").fit(
        with_term_frequencies(documents, text)
    )

    def with_embedding(df: DataFrame, column: str) -> DataFrame:
        normalised = Normalizer(inputCol="_weights", outputCol="_unit").transform(
            idf_model.transform(with_term_frequencies(df, column))
        )
        embedding = when(size("_words") > 0, vector_to_array(col("_unit"), "float32"))
        return normalised.withColumn("embedding", embedding).drop(
            "_words", "_counts", "_weights", "_unit"
        )

    return with_embedding
