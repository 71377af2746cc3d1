"""The operators applied to whole tables of a folder, as jobs of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicrm.llm import boilerplate, byte_bpe, class_model, decontamination, mixing, near_duplicates, quality, repeated_passages, shards, vector_search
from omnicrm.operators.quantiles import global_rank
from omnicrm.storage import durable
from omnicrm.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: shingles of four
    words, linked at four or fewer differing bits."""
    prints = near_duplicates.simhash_fingerprints(read(spark, data_dir, "documents"), shingle_words=4)
    groups = near_duplicates.fingerprint_components(prints, radius=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items share ten consecutive words with each document."""
    index = durable(decontamination.positional_index(read(spark, data_dir, "documents")))
    found = decontamination.phrase_matches(index, read(spark, data_dir, "benchmark"), width=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of good quality, by a model that has seen the
    labels of two thirds of the labelled documents."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.fit_quality_model(docs, labels.where(~held_out))
    scores = docs.select("doc_id", quality.quality_score(model, F.col("text")).alias("score"))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_text_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every web page without the lines that its site repeats on
    more than a tenth of its different pages, with the number of lines before and after."""
    pages = read(spark, data_dir, "pages").select(
        "page_id", boilerplate.page_host(F.col("url")).alias("host"), boilerplate.page_text(F.col("html")).alias("text")
    )
    lines = lambda: F.when(F.coalesce("text", F.lit("")) == "", 0).otherwise(F.size(F.split("text", "\n")))
    kept = boilerplate.drop_boilerplate(pages.withColumn("n_lines", lines()), site="host")
    return kept.withColumn("n_kept", lines())


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return token_digests(read(spark, data_dir, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Encode documents and decode them again; return counts and digests."""
    return byte_bpe.encode(docs, byte_bpe.default_ranks(), check=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the strings of 400 bytes that also start elsewhere."""
    docs = read(spark, data_dir, "documents")
    kept = repeated_passages.remove_spans(docs, repeated_passages.repeated_spans(docs, length=400))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a class bigram model learnt from six sevenths of them."""
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2"
    corpus = class_model.counted_blocks(read(spark, data_dir, "documents"), id="doc_id", text="text", train=f"not ({held_out})")
    model = class_model.fit_class_model(corpus)
    scores = class_model.text_scores(corpus, model)
    return scores.select(
        "doc_id", F.expr(held_out).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes, of documents alike in length, alphabet and word length."""
    docs = read(spark, data_dir, "documents")
    characters = F.char_length("text")
    dimensions = {
        "characters": characters,
        "bytes a character": F.try_divide(F.octet_length("text"), characters),
        "spaces a character": F.try_divide(characters - F.char_length(F.replace("text", F.lit(" "), F.lit(""))), characters),
    }
    dealt = shards.kd_shards(docs, dimensions, shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding among all others."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", vector_search.whole_numbers("embedding", 256).alias("vector"))
    return vector_search.top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of one and a half times the corpus takes the words of every
    document.  Sources weigh 3, 1 and 2, again and again, in the order of their names."""
    docs = read(spark, data_dir, "documents")
    turn = F.col("place") % 3
    named = global_rank(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], out="place")
    weights = named.select("source", F.when(turn == 1, 3).when(turn == 2, 1).otherwise(2).alias("weight"))
    mixture = mixing.mix_sources(docs, weights, share=1.5, most_repeats=2)
    taken = mixture.spans.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return mixture.documents.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
