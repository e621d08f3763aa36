"""Built-in corpus jobs, each taking ``(spark, sf_dir)`` like those in ``layerflow.jobs``.

``sf_dir`` contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.jobs.workspace import source_table
from layerflow.llm import markup, mixing, quality_classifier
from layerflow.llm.bpe import BytePairEncoding
from layerflow.llm.language_id import LanguageIdentifier
from layerflow.llm.language_profiles import LanguageProfiles
from layerflow.llm.ppm import PpmModel
from layerflow.llm.rows import row_key
from layerflow.llm.simhash import SimHash, as_hex
from layerflow.llm.token_files import read_tokens, write_tokens
from layerflow.llm.unigram import UnigramModel
from layerflow.llm.voronoi_knn import VoronoiJoin, quantise
from layerflow.llm.warc import WarcWriter, read_warc
from layerflow.llm.workers import prepare_workers
from layerflow.operators.skew import join_salted
from layerflow.session import run_concurrently
from layerflow.storage import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
"""The tokenizer file used by these jobs, located in ``$TOKENIZER_DIR``."""
END_OF_DOCUMENT_ID = 1
MIN_QUALITY = 0.3
NEAR_DEDUP_SIMHASH = SimHash(shingle_words=4, max_distance=4, seed=42)


def _assign_fold(num_folds: int) -> Column:
    """Assign a holdout fold from the CRC32 of ``doc_id``, so other systems can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def train_quality_classifier(
    spark: SparkSession, sf_dir: str
) -> quality_classifier.QualityClassifier:
    """Train the quality classifier on labelled documents, holding out the first of five folds."""
    labels = source_table(spark, sf_dir, "labels").filter(_assign_fold(5) != 0)
    return quality_classifier.train(source_table(spark, sf_dir, "documents"), labels)


def train_language_identifier(spark: SparkSession, sf_dir: str) -> LanguageIdentifier:
    """Train the language identifier on the documents, holding out the first of five folds."""
    train_docs = source_table(spark, sf_dir, "documents").filter(_assign_fold(5) != 0)
    return LanguageIdentifier(LanguageProfiles.train(train_docs))


def build_training_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix of 1.5 times the corpus size, with source weights 5, 2, 1 and up to two epochs."""
    weight_fn = mixing.repeating_weights([5, 2, 1])
    return mixing.plan_mix(docs, weight_fn, budget_share=1.5, max_epochs=2)


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each document's BPE ``ids``, token count, and digests of the ids and decoded text."""
    round_trip = BytePairEncoding(TOKENIZER_FILE).round_trip(F.col("text"))
    return docs.select("doc_id", round_trip.alias("both")).select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("both.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
        "both.ids",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    score = train_quality_classifier(spark, sf_dir).score(F.col("text")).alias("score")
    docs = source_table(spark, sf_dir, "documents")
    scored = docs.select("doc_id", (_assign_fold(5) == 0).alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def token_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write compressed token files and return each document's offset, token count and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_tokens(
        source_table(spark, sf_dir, "documents"),
        output_dir,
        TOKENIZER_FILE,
        END_OF_DOCUMENT_ID,
    )
    tokens = read_tokens(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = NEAR_DEDUP_SIMHASH.groups(source_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", as_hex(F.col("fingerprint")))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC files with payload deduplication and return the record metadata."""
    output_dir = scratch_folder(spark, "warc")
    WarcWriter(min_revisit_bytes=1000).write(
        source_table(spark, sf_dir, "pages"), output_dir
    )
    records = read_warc(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with PPM and a unigram baseline, both trained on six of seven folds."""
    docs = source_table(spark, sf_dir, "documents")
    held_out = _assign_fold(7) == 2
    train_docs = docs.filter(~held_out)
    keyed_docs = docs.select(row_key("doc_id", F.col("text")), "text")

    def score_with_unigram() -> DataFrame:
        model = UnigramModel.train(train_docs)
        scored = model.score(keyed_docs, "key").withColumnRenamed(
            "log10p", "base_score"
        )
        return scored.withColumn("train_tokens", F.lit(model.tokens).cast("long"))

    def score_with_ppm() -> DataFrame:
        return (
            PpmModel.train(train_docs).score(keyed_docs, "key").dropDuplicates(["key"])
        )

    # Prepare workers up front so the two threads do not both ship the package.
    prepare_workers(spark)
    scores = join_salted(
        *run_concurrently(spark, [score_with_unigram, score_with_ppm]), ["key"]
    )
    return scores.withColumn("doc_id", F.col("key.id")).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        F.col("log10p").alias("score"),
        "bits_per_symbol",
    )


def bpe_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests to compare with another tokenizer."""
    return encode_documents(source_table(spark, sf_dir, "documents")).drop("ids")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of every web page and document.

    Each row has either a ``page_id`` or a ``doc_id``. Pages use their visible text, host and
    declared language as signals. Documents use their text, with the source in place of a host.
    """
    identifier = train_language_identifier(spark, sf_dir)
    html = F.col("html")
    pages = identifier.identify(
        source_table(spark, sf_dir, "pages"),
        "page_id",
        markup.extract_visible_text(html),
        markup.extract_host(F.col("url")),
        markup.extract_declared_language(html),
    )
    docs = source_table(spark, sf_dir, "documents")
    docs = identifier.identify(docs, "doc_id", F.col("text"), F.col("source"))
    predictions = docs.unionByName(pages, allowMissingColumns=True)
    held_out = F.coalesce(_assign_fold(5) == 0, F.lit(True)).alias("held_out")
    return predictions.select(
        "doc_id", "page_id", "language", "confidence", "accepted", held_out
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan the training mix and report the number of words sampled from each document."""
    return build_training_mix(source_table(spark, sf_dir, "documents")).report()


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantised inner product."""
    vectors = source_table(spark, sf_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", quantise(F.col("embedding"), 256).alias("embedding")
    )
    return VoronoiJoin(k=5).search(vectors.filter(F.col("vec_id") % 50 == 0), vectors)
