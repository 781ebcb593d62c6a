"""Corpus operators configured with production settings, each run over full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import find_leaks
from shelfcast.llm.jaccard import jaccard_groups
from shelfcast.llm.language import (
    document_evidence,
    fit_language_model,
    identify_languages,
    page_evidence,
)
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.packing import CONTEXT_LENGTH, pack_mixture
from shelfcast.llm.page_differencing import extract_main_text
from shelfcast.llm.pretokens import tokenizer_path
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.toxicity import fit_toxicity_model, score_toxicity
from shelfcast.llm.url_filter import Rule, classify_urls
from shelfcast.llm.voronoi import quantize, top_inner_products
from shelfcast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<double>",
}
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document belongs to the 20% holdout set, whose labels are reserved for testing."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted language and its probability for every document and web page.

    Each row has either a ``doc_id`` or a ``page_id``. For pages, the declared language and URL serve as
    additional evidence. The documents' ``lang`` column is only used to train the text model.
    """
    docs, pages = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "pages")
    )
    model = fit_language_model(docs)
    doc_languages = identify_languages(
        document_evidence(docs), model
    ).withColumnRenamed("id", "doc_id")
    page_languages = identify_languages(page_evidence(pages), model).withColumnRenamed(
        "id", "page_id"
    )
    return doc_languages.unionByName(page_languages, allowMissingColumns=True)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard >= 0.75 on five-word shingles)."""
    return jaccard_groups(read_corpus_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(w) - 4, 1)), lambda i: array_to_string(w[i + 1:i + 5], ' '))) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS MATERIALIZED (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY 1, 2),
links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes
"""


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and the positions of the three base phrases."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner-product neighbors of every 50th embedding, quantized to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in packed 2,048-token sequences that all match the corpus source mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_mixture(docs, tokenizer_path(TOKENIZER, tokenizer_dir), END_ID)
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those exceeding the 2,048-token context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_path(TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LENGTH)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~is_held_out()))
    )
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_shared_lines"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest similarity."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "leaks.item_id AS item_ids",
        "coalesce(array_max(leaks.similarity), 0D) AS similarity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by rule, falling back to models trained on rule-labeled URLs."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
