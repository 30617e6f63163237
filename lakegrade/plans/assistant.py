"""Jobs behind the question-answering assistant: indexing, search, routing, prompts and answers, all in batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, when, xxhash64

from lakegrade.concurrency import run_concurrently
from lakegrade.operators import learned_routing
from lakegrade.operators.chat import (
    Connector,
    Model,
    answer_prompts,
    live_model,
    replay_model,
    route_with_model_fallback,
)
from lakegrade.operators.chunking import Chunker
from lakegrade.operators.drilldown import drill_down
from lakegrade.operators.embedding import (
    Encoder,
    SentenceModel,
    make_sentence_encoder,
    fit_tf_idf_encoder,
)
from lakegrade.operators.prompts import compose_prompts, with_context
from lakegrade.operators.routing import classify, route
from lakegrade.operators.scores import latest_run
from lakegrade.operators.skew import apply_per_distinct_value, get_shuffle_partitions
from lakegrade.operators.sql_answers import answer_with_sql
from lakegrade.operators.vector_search import APPROXIMATE, EXACT
from lakegrade.plans import stages
from lakegrade.plans.inputs import load_all_silver, read_keywords, load_word_encoder
from lakegrade.plans.medallion import LakePaths
from lakegrade.sources.csv_folders import write_report
from lakegrade.sources.documents import filter_markdown_files, normalise_line_endings
from lakegrade.sources.parquet import store
from lakegrade.sources.search_index import PASSAGES_PER_QUESTION, ChunkIndex
from lakegrade.sources.tables import read_table
from lakegrade.workspace import checkpoint_dataframe, new_output_path


def chunk_documents(
    spark: SparkSession,
    data_dir: str,
    size: int = 600,
    overlap: int = 100,
    separator: str = "\n\n",
) -> DataFrame:
    """The Markdown documents cut into chunks along paragraph borders."""
    documents = filter_markdown_files(
        read_table(spark, data_dir, "kb_documents", spread=True)
    )
    return Chunker(size, overlap, separator).chunk(documents)


def embed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's vector under the data folder's word vectors."""
    embedded = load_word_encoder(spark, data_dir)(
        _read_questions(spark, data_dir), "question"
    )
    return embedded.select("question_id", "n_tokens", "embedding")


def embed_with_sentence_model(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], SentenceModel] | None = None,
) -> DataFrame:
    """Every chunk and every question (`kind`, `id`) with its `embedding` under the caller's sentence model.

    Each distinct text is encoded once. Without a model, the vectors are TF-IDF weights fitted on all the texts.
    """
    documents = normalise_line_endings(
        filter_markdown_files(read_table(spark, data_dir, "kb_documents", spread=True))
    )
    chunks = Chunker().chunk(documents).select(lit("chunk").alias("kind"), "id", "text")
    questions = _read_questions(spark, data_dir).select(
        lit("question"), col("question_id").cast("string"), "question"
    )
    texts = checkpoint_dataframe(chunks.union(questions))
    encoder = (
        make_sentence_encoder(load_model)
        if load_model
        else fit_tf_idf_encoder(texts, "text")
    )

    def encode(distinct: DataFrame) -> DataFrame:
        # Texts are few bytes and slow to encode, so partitions must not be merged by their size.
        return encoder(
            distinct.repartition(get_shuffle_partitions(distinct), xxhash64("text")),
            "text",
        )

    return apply_per_distinct_value(texts, "text", "id", encode).drop("text")


def index_knowledge_base(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    folder: str | None = None,
    encoder: Encoder | None = None,
) -> DataFrame:
    """The stored search index, built first if it is empty, from a `folder` of Markdown files or `kb_documents`.

    The `encoder` defaults to the data folder's word vectors. Jobs that search the index must be given the same one.
    """
    return _index(spark, data_dir, output, encoder, folder).read()


def search_chunks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder | None = None,
    k: int = PASSAGES_PER_QUESTION,
) -> DataFrame:
    """The `k` chunks nearest to each question by cosine similarity. `output` is the place of the index."""
    return (
        _index(spark, data_dir, output, encoder)
        .search(_read_questions(spark, data_dir), k)
        .drop("text")
    )


def search_chunks_approx(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder | None = None,
    k: int = PASSAGES_PER_QUESTION,
    reach: float = APPROXIMATE,
) -> DataFrame:
    """`k` near chunks for each question, from the few cells of the stored structure that lie in its direction."""
    hits = _index(spark, data_dir, output, encoder).search(
        _read_questions(spark, data_dir), k, reach
    )
    return hits.select("question_id", "hit_rank", "chunk_id", "score")


def assemble_context(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder | None = None,
    k: int = PASSAGES_PER_QUESTION,
    reach: float = EXACT,
) -> DataFrame:
    """Each question's passages joined into one text that cites their sources."""
    questions = _read_questions(spark, data_dir)
    passages = _index(spark, data_dir, output, encoder).search(questions, k, reach)
    return with_context(questions.select("question_id"), passages)


def keyword_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each question needs figures, documents or both, going by the keyword lists."""
    return classify(
        _read_questions(spark, data_dir), read_keywords(spark, data_dir)
    ).drop("question", "router_reply")


def route_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's route by keywords or, where they are unsure, by a model's recorded opinion."""
    return _route_questions(spark, data_dir).select(
        "question_id", "strategy", "confidence", "method"
    )


def learned_router(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a router on the recorded opinions, store it, and route every question with the stored copy.

    Its accuracy on the held-out questions is written beside that of the keywords, as the CSV report `accuracy`.
    """
    output = output or new_output_path(spark, "router")
    labelled = learned_routing.with_labels(_read_questions(spark, data_dir))
    learned_routing.train_router(labelled, f"{output}/model")
    predictions = learned_routing.predict_routes(labelled, f"{output}/model")
    rivals = classify(predictions, read_keywords(spark, data_dir))
    renamed = rivals.withColumnsRenamed({"predicted": "learned", "strategy": "keyword"})
    write_report(
        learned_routing.compute_holdout_accuracy(renamed, "learned", "keyword"),
        f"{output}/accuracy",
    )
    return predictions.select(
        "question_id", "label", "split", "predicted", "probability"
    )


def question_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run's checks for the entity, status and domain that each question mentions."""
    run = latest_run(read_table(spark, data_dir, "quality_log"))
    entities = read_table(spark, data_dir, "entities")
    return drill_down(_read_questions(spark, data_dir), run, entities).drop(
        "question", "router_reply"
    )


def build_prompts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    encoder: Encoder | None = None,
    k: int = PASSAGES_PER_QUESTION,
    reach: float = EXACT,
) -> DataFrame:
    """Each question's prompt, with the quality figures and passages that its route calls for. No model is called."""
    search = partial(_index(spark, data_dir, output, encoder).search, k=k, reach=reach)
    prompts = _build_routed_prompts(
        spark, data_dir, _route_questions(spark, data_dir), search
    )
    return prompts.select(
        "question_id", "strategy", "n_matches", "n_chunks", "sources", "prompt"
    )


def copilot_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    connect: Connector | None = None,
    encoder: Encoder | None = None,
    k: int = PASSAGES_PER_QUESTION,
    reach: float = EXACT,
) -> DataFrame:
    """Each question's answer from the caller's language model, with its route, its sources and the call's status.

    The model is also asked to route the questions that keywords cannot. Without one, the replies in `model_replies`
    stand in, and `answered_by` says 'recording' instead of 'model'.
    """
    questions = _read_questions(spark, data_dir)
    keywords = read_keywords(spark, data_dir)
    model = _model(spark, data_dir, connect, "chat_reply", "chat_error")
    routed = route(
        route_with_model_fallback(questions, keywords, model) if connect else questions,
        keywords,
    )
    search = partial(_index(spark, data_dir, output, encoder).search, k=k, reach=reach)
    answers = answer_prompts(
        _build_routed_prompts(spark, data_dir, routed, search), model
    ).select(
        "question_id",
        "question",
        "answer",
        "strategy",
        "method",
        "confidence",
        "sources",
        "status",
        "error",
    )
    return answers.withColumn("answered_by", lit("model" if connect else "recording"))


def question_sql_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    connect: Connector | None = None,
) -> DataFrame:
    """For each question about figures, the cells that the model's SQL returns from the gold tables.

    Without a model, the replies in `model_replies` stand in. Three tables are stored beside the warehouse:
    `sql_reasons` says why a question has no result, `failed_checks` is what to show where SQL is missing, and
    `latest_checks` where it was refused or failed. `n_rows` counts the fallback of a missing or failed query.
    """
    lake = LakePaths(output or new_output_path(spark, "lake"))
    log = read_table(spark, data_dir, "quality_log")
    warehouse = lake.warehouse(spark)
    worst_first = log.filter("status = 'FAIL'").orderBy(desc("failed_pct"))
    warehouse.connect()
    failures, latest, *_ = run_concurrently(
        spark,
        lambda: store(worst_first, f"{lake.root}/failed_checks").count(),
        lambda: store(latest_run(log), f"{lake.root}/latest_checks").count(),
        lambda: warehouse.replace_table(stages.LOG_TABLE, log),
        lambda: stages.build_gold(
            spark, warehouse, load_all_silver(spark, data_dir), log
        ),
    )
    tables = (*stages.KPI_TABLES, stages.DASHBOARD_TABLE, stages.LOG_TABLE)
    model = _model(spark, data_dir, connect, "sql_reply", "string(NULL)")
    answers = answer_with_sql(
        _route_questions(spark, data_dir).filter("strategy != 'rag'"),
        warehouse.database,
        tables,
        model,
    )
    store(
        answers.select("question_id", "status", "reason").filter("status != 'ok'"),
        f"{lake.root}/sql_reasons",
    )
    fallback = when(col("status") == "missing", failures).when(
        col("status") == "failed", latest
    )
    return answers.withColumn("n_rows", coalesce(fallback, "n_rows")).drop("reason")


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions").drop("asked_at")


def _route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return route(_read_questions(spark, data_dir), read_keywords(spark, data_dir))


def _model(
    spark: SparkSession,
    data_dir: str,
    connect: Connector | None,
    reply: str,
    error: str,
) -> Model:
    if connect:
        return live_model(connect)
    recorded = read_table(spark, data_dir, "model_replies")
    return replay_model(
        recorded.selectExpr("question_id", f"{reply} AS reply", f"{error} AS error")
    )


def _index(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    encoder: Encoder | None,
    folder: str | None = None,
) -> ChunkIndex:
    index = ChunkIndex(
        spark,
        output or new_output_path(spark, "index"),
        encoder or load_word_encoder(spark, data_dir),
    )
    index.ensure_built(
        folder or read_table(spark, data_dir, "kb_documents", spread=True)
    )
    return index


def _build_routed_prompts(
    spark: SparkSession, data_dir: str, routed: DataFrame, search: Callable
) -> DataFrame:
    log = read_table(spark, data_dir, "quality_log")
    entities = read_table(spark, data_dir, "entities")
    return compose_prompts(routed, log, entities, search)
