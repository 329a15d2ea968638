"""Predefined queries over a corpus directory, each a function of ``(spark, data_dir)``.

Each query runs an operator with fixed parameters and summarizes its output. The matching ``*_SQL`` constant is a
reference implementation in plain DuckDB SQL, covering as much of the result as SQL can express, and the tests
compare the query against it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    floor,
    lit,
    regexp_extract_all,
    sha2,
    size,
    transform,
    when,
)

from tickbars.llm.corpus import in_fold, read_table
from tickbars.llm.decontamination import find_contamination
from tickbars.llm.jaccard import jaccard_join
from tickbars.llm.licenses import fit_license_model, scan_licenses
from tickbars.llm.mixing import plan_mix, weight_round_robin
from tickbars.llm.quality import fit_grade_model, grade_documents
from tickbars.llm.substrings import remove_repeated_substrings
from tickbars.llm.subwords import SubwordTokenizer
from tickbars.llm.toxicity import tag_toxicity, fit_tagger_on_document_labels
from tickbars.llm.url_filter import apply_url_rules, create_rules_df
from tickbars.llm.vector_search import build_index, search_top_k
from tickbars.llm.words import WORD_PATTERN

# Site-level rules take priority over the host keyword blocklist (advertising, gambling, pornography and spam).
SITE_RULES = (
    ("net/", "block", 1),
    ("example.net/en/", "allow", 1),
    ("example.com/de/", "block", 1),
    ("org/fr/", "allow", 1),
)
UNWANTED_HOST_WORDS = (
    "ads",
    "adserver",
    "bets",
    "betting",
    "casino",
    "poker",
    "porn",
    "spam",
    "tracker",
    "xxx",
)

# Data mix settings: source weights (assigned round-robin), size relative to the corpus, and max repeats per source.
MIX_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MIX_REPEATS = 2

_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
with recursive docs as (select doc_id, regexp_extract_all({_LOWER_TEXT}, '{WORD_PATTERN}') w from documents),
words as (select doc_id, len(w) n, unnest(w) word, unnest(range(len(w))) i from docs),
shingles as (
    select distinct doc_id, string_agg(word, ' ') over ahead shingle from words
    window ahead as (partition by doc_id order by i rows between current row and 2 following)
    qualify i = 0 or i + 3 <= n),
sizes as (select doc_id, count(shingle) n_shingles from docs left join shingles using (doc_id) group by doc_id),
pairs as (
    select x.doc_id a, y.doc_id b, count(*) shared
    from shingles x join shingles y on x.shingle = y.shingle and x.doc_id != y.doc_id group by all),
links as (
    select a, b from pairs join sizes x on a = x.doc_id join sizes y on b = y.doc_id
    where 100 * shared >= 90 * (x.n_shingles + y.n_shingles - shared)),
reach(doc_id, other) as (select doc_id, doc_id from docs union select doc_id, b from reach join links on other = a)
select doc_id, n_shingles, min(other) component_id, (select count(*) from links where a = doc_id) n_links
from sizes join reach using (doc_id) group by doc_id, n_shingles
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
with docs as (select doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') w from documents),
items as (select item_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') w from benchmark),
patterns as (
    select item_id, n, unnest([array_to_string(w[i:i + n - 1], ' ') for i in range(1, len(w) - n + 2)]) passage
    from (select *, least(len(w), 10) n from items where len(w) > 0)),
words as (select doc_id, unnest(w) word, unnest(range(len(w))) i from docs),
passages as (
    select doc_id, n, i, string_agg(word, ' ') over ahead passage from words, (select distinct n from patterns)
    window ahead as (partition by doc_id, n order by i rows between current row and n - 1 following)),
hits as (
    select doc_id, item_id::varchar item, unnest(range(i, i + n)) word from passages join patterns using (n, passage))
select doc_id, any_value(len(w)) n_words, count(distinct word) n_hit, count(distinct item) n_items,
    sha256(coalesce(string_agg(distinct item, ',' order by item), '')) items_sha256, count(word) > 0 contaminated
from docs left join hits using (doc_id) group by doc_id
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product of every 100th embedding, with values quantized to 1/1024."""
    quantized = transform(
        "embedding", lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * 1024))
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return search_top_k(
        build_index(vectors), vectors.filter(col("vec_id") % 100 == 0), k=10
    )


NEAREST_EMBEDDINGS_SQL = """
with vectors as (
    select vec_id, [floor(1024 * x::double) for x in embedding] v from embeddings
    where len([x for x in embedding if isfinite(x)]) = len(embedding)),
scores as (
    select q.vec_id query_id, c.vec_id, list_dot_product(q.v, c.v)::bigint score
    from vectors q join vectors c on q.vec_id % 100 = 0 and q.vec_id != c.vec_id)
select query_id, (row_number() over (partition by query_id order by score desc, vec_id))::int rank, vec_id, score
from scores qualify rank <= 10
"""


WORD_FREQUENCY_SCORES_SQL = f"""
with tokens as (
    select doc_id, crc32(doc_id::varchar) % 5 = 1 held_out,
        unnest(regexp_extract_all({_LOWER_TEXT}, '{WORD_PATTERN}') || ['']) token from documents),
counts as (select token, count(*) c from tokens where not held_out group by token),
totals as (select coalesce(sum(c), 0)::bigint n, count(*) v from counts)
select doc_id, held_out, count(*) n_tokens, count(c) n_known, n train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) base_score
from tokens left join counts using (token), totals group by doc_id, held_out, n
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its site ``rule``, falling back to a blocked host keyword ``pattern``."""
    rules = [
        *SITE_RULES,
        *((f"*^{word}^*", "block", 0) for word in UNWANTED_HOST_WORDS),
    ]
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, rules)
    )
    site_rule = when(col("priority") > 0, col("pattern")).alias("rule")
    return verdicts.select("page_id", "host", "path", site_rule, "verdict", "pattern")


URL_VERDICTS_SQL = f"""
with parts as (
    select page_id, regexp_extract(url, '://([^/?#]*)', 1) as text,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') as path from pages),
urls as (select page_id, {_LOWER_TEXT} as host, path from parts),
rules as (select *, split_part(rule, '/', 1) site from (values {str(SITE_RULES)[1:-1]}) r(rule, verdict, priority))
select page_id, host, path, arg_max(rule, length(rule)) as rule,
    coalesce(arg_max(verdict, length(rule)), if(
        list_has_any(regexp_extract_all(host, '[a-z0-9]+'), {list(UNWANTED_HOST_WORDS)}), 'block', 'allow')) verdict
from urls left join rules on ends_with('.' || host, '.' || site) and starts_with(path, rule[length(site) + 1:])
group by page_id, host, path
"""


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade documents as 0 (low quality), 1 (well written but toxic) or 2, and set ``keep`` if likely at least 1."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    grade = col("quality") * (2 - coalesce("toxic", lit(0)))
    model = fit_grade_model(
        docs, labels.filter(~in_fold(0)).select("doc_id", grade.alias("grade"))
    )
    graded = grade_documents(docs, model, min_grade=1)
    return graded.select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "expected_grade",
        "tail_probability",
        "keep",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families detected in each document and the paragraphs that declare them."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id", "licenses", "license_findings"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"),
        weight_round_robin(MIX_WEIGHTS),
        MIX_VOLUME,
        MIX_REPEATS,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a hash of the remaining words."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words=50
    )
    remaining_words = regexp_extract_all(
        coalesce("text", lit("")), lit(WORD_PATTERN), 0
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(array_join(remaining_words, " "), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = f"""
with docs as (select doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') w from documents),
words as (select doc_id, len(w) n, unnest(w) word, unnest(range(len(w))) i from docs),
passages as (
    select *, if(i + 50 <= n, string_agg(word, ' ') over ahead, null) passage from words
    window ahead as (partition by doc_id order by i rows between current row and 49 following)),
repeats as (select *, passage is not null and doc_id > min(doc_id) over (partition by passage) seen from passages),
judged as (
    select doc_id, i, word, bool_or(seen) over (partition by doc_id order by i rows 49 preceding) removed from repeats)
select doc_id, count(word) n_words, count(word) filter (removed) n_removed,
    sha256(coalesce(string_agg(word, ' ' order by i) filter (not removed), '')) kept_sha256
from docs left join judged using (doc_id) group by doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, using a tagger trained on four of the five folds."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    tagged = tag_toxicity(
        docs, fit_tagger_on_document_labels(docs, labels.filter(~in_fold(0)))
    )
    score = col("toxicity").alias("score")
    predicted = (col("toxicity") >= 0.5).cast("int").alias("predicted")
    return tagged.select(
        "doc_id", in_fold(0).alias("held_out"), score, predicted, "toxic_spans"
    )
