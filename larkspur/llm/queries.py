"""Jobs over a folder of tables: each is ``job(spark, folder) -> DataFrame``.

Tokenizer files come from the folder in environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.bpe_automaton import encode_and_decode
from larkspur.llm.chats import format_chats, loss_text, parse
from larkspur.llm.language import identify, learn_languages
from larkspur.llm.language_model import score_texts
from larkspur.llm.near_copies import near_copies
from larkspur.llm.packing import pack
from larkspur.llm.quality_model import QualityModel, learn_quality, score_quality
from larkspur.llm.quality_rules import judge_lines
from larkspur.llm.repeats import remove_repeats
from larkspur.llm.runs import find_runs
from larkspur.llm.token_store import read_tokens, write_tokens
from larkspur.llm.tokens import tokenizer_file
from larkspur.llm.vector_search import greatest_products
from larkspur.llm.whitening import whiten
from larkspur.session import work_dir
from larkspur.tables import read_table

#: Vectors without null, NaN or infinite entries; null vectors don't pass.
FINITE = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of doc_id as text, from which nothing is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to a coded store, read it back, and give each document's place and checksum."""
    path = work_dir(spark, "token_store")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors, by integer inner product, of every fiftieth embedding."""
    vectors = read_table(spark, folder, "embeddings").where(FINITE)
    vectors = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    found = greatest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids in sequences of 1,024, one row per piece of a document."""
    pieces = pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line rules for every document."""
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "left_words"]
    return judge_lines(read_table(spark, folder, "documents")).select("doc_id", *columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """The classifier learned from the folder's quality labels of documents that aren't held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return learn_quality(read_table(spark, folder, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    scored = score_quality(read_table(spark, folder, "documents"), quality_model(spark, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    found = remove_repeats(read_table(spark, folder, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80 percent or more."""
    return near_copies(read_table(spark, folder, "documents"), words=2, percent=80)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back from the formatted text and gives digests of what was read."""
    chats = format_chats(turns).select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words of each text, and digests of all its runs and of the text without their repetitions."""
    found = find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.withColumn("longest", longest).withColumn("lines", F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        "longest.length",
        (-F.col("longest.shorter")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.shorter")).alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding, rounded to 64ths, along the sixteen leading principal components of all distinct ones."""
    vectors = read_table(spark, folder, "embeddings").where(FINITE)
    return whiten(vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double")) + 1_000_000).alias("vector")))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a model of word pairs learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    found = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
