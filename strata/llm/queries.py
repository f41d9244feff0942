"""Corpus jobs over a folder of Parquet tables, with their production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.binary_search import nearest_codes, sign_codes
from strata.llm.bpe import default_vocabulary, encode_texts
from strata.llm.centroids import cluster_vectors
from strata.llm.html_text import extract_text
from strata.llm.language_id import identify_languages, language_samples
from strata.llm.license_scan import scan_licenses
from strata.llm.line_dedup import drop_shared_lines
from strata.llm.packing import pack_documents
from strata.llm.personal_data import KINDS, find_personal_data, fit_tagger, labelled_windows
from strata.llm.simhash import near_duplicates
from strata.llm.spot_signatures import compare_with_edits
from strata.llm.substring_dedup import drop_repeated_passages
from strata.llm.vector_codes import compress_vectors


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    out = drop_repeated_passages(_table(spark, folder, "documents", "doc_id", "text"))
    return out.select("row.doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest sign codes for every fiftieth embedding, among all embeddings."""
    codes = sign_codes(_table(spark, folder, "embeddings", "vec_id", "embedding"))
    return nearest_codes(codes, codes.where("vec_id % 50 = 0"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    out = encode_texts(_table(spark, folder, "documents", "doc_id", "text"), default_vocabulary())
    return out.select("row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how it compares with an edited copy and with the next document."""
    out = compare_with_edits(_table(spark, folder, "documents", "doc_id", "text"))
    return out.select("doc_id", "n_chars", _sha256(F.col("edited")).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document, or piece of one, in sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents", "doc_id", "text"), default_vocabulary())


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents, with coverage and place."""
    return scan_licenses(_table(spark, folder, "documents", "doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most two differing bits."""
    out = near_duplicates(_table(spark, folder, "documents", "doc_id", "text"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    out = extract_text(_table(spark, folder, "pages", "page_id", "url", "html"))
    return out.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents", "doc_id", "text", "lang")
    samples = language_samples(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    return identify_languages(docs.select("doc_id", "text"), samples).select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that three or more documents share."""
    out = drop_shared_lines(_table(spark, folder, "documents", "doc_id", "text"))
    return out.select("row.doc_id", "n_lines", "n_dropped", _sha256(F.col("kept")).alias("kept_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings, and how far they are from what they stand for."""
    out = compress_vectors(_table(spark, folder, "embeddings", "vec_id", "embedding", "label"))
    return out.select("row.vec_id", "code", "error", "label_error", "codebooks_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in eight clusters around centroids."""
    out = cluster_vectors(_table(spark, folder, "embeddings", "vec_id", "embedding"))
    centroid = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return out.select("row.vec_id", "cluster", "distance", "cluster_inertia", "inertia", _sha256(centroid).alias("centroid_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts of what the patterns find, and all spans."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    out = find_personal_data(docs, fit_tagger(labelled_windows(docs)))
    sure = F.filter("spans", lambda s: s.by_pattern)
    count = lambda kind: F.size(F.filter(sure, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return out.select("row.doc_id", *map(count, KINDS), _sha256(written(sure)).alias("base_sha256"), written(F.col("spans")).alias("spans"))
