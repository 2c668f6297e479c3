"""The jobs on all odd rows, against plain Python versions of what they return."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxonomist.llm import jobs, language, language_model, near_duplicates
from taxonomist.llm.tokens import token_ids

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(odd_documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    odd_documents.write.parquet(f"{path}/documents.parquet")
    odd_documents.selectExpr(
        "doc_id", "cast(doc_id % 2 as int) quality", "cast(null as int) toxic").write.parquet(
        f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def empty_folder(odd_documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    odd_documents.limit(0).write.parquet(f"{path}/documents.parquet")
    odd_documents.selectExpr("doc_id", "1 quality", "1 toxic").limit(0).write.parquet(
        f"{path}/labels.parquet")
    return path


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.mark.parametrize("job", [
    jobs.document_languages, jobs.document_fingerprints, jobs.document_token_files,
    jobs.document_quality_rules, jobs.document_near_duplicates, jobs.document_quality,
    jobs.document_shards, jobs.document_language_model, jobs.document_mix, jobs.document_packing])
def test_an_empty_table_has_an_empty_result(spark, empty_folder, job):
    assert job(spark, empty_folder).collect() == []


def test_languages(spark, folder, odd_rows):
    got = by_id(jobs.document_languages(spark, folder))
    for doc_id, text, *_ in odd_rows:
        row = got.pop(doc_id)
        letters = any(c.isalpha() for c in text or "")
        assert row.lang_pred in (("en", "fr") if letters else ("und",))
        assert 0 <= row.score <= 1 and row.held_out == (fold(doc_id) == 0)
    assert not got


def runs(text):
    words = WORD.findall(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similarity(one, other):
    a, b = runs(one), runs(other)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_fingerprints(spark, folder, odd_rows):
    got = by_id(jobs.document_fingerprints(spark, folder))
    texts = sorted(((i, t or "") for i, t, *_ in odd_rows), reverse=True)
    marks, errors = {}, []
    for (doc_id, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        row, cut = got.pop(doc_id), len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert marks.setdefault(text, row.fingerprint) == row.fingerprint
        errors += [row.near_edited - similarity(text, edited), row.near_next - similarity(text, after)]
    assert not got and max(map(abs, errors)) < 0.25 and abs(np.mean(errors)) < 0.02


def encoded(texts, name, end):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [[*e.ids, end] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files(spark, folder, odd_rows):
    got, start = by_id(jobs.document_token_files(spark, folder)), 0
    ids = encoded([r[1] or "" for r in odd_rows], "word_bpe_49k.json", 1)
    for (doc_id, *_), own in zip(odd_rows, ids):
        assert tuple(got.pop(doc_id)) == (doc_id, start, len(own), crc(own))
        start += len(own)
    assert not got


def test_packing(spark, folder, odd_rows):
    rows = jobs.document_packing(spark, folder).collect()
    ids = dict(zip([r[0] for r in odd_rows],
                   encoded([r[1] or "" for r in odd_rows], "byte_bpe_50k.json", 0)))
    covered, sequences = Counter(), {}
    for r in rows:
        own = ids[r.doc_id]
        assert r.doc_tokens == len(own) and r.ids_crc32 == crc(own[r.start:r.start + r.length])
        covered[r.doc_id] += r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered == {k: len(v) for k, v in ids.items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= 1.05 * sum(covered.values()) / 1024 + 1


def test_quality_rules(spark, folder, odd_rows):
    got = by_id(jobs.document_quality_rules(spark, folder))
    for doc_id, text, *_ in odd_rows:
        row, text = got.pop(doc_id), text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == failed and not (failed and row.kept)
    assert not got


def test_shards(spark, folder, odd_rows):
    rows = jobs.document_shards(spark, folder).collect()
    texts = {r[0]: (r[1] or "").encode() for r in odd_rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        k: (len(t) + 1, zlib.crc32(t)) for k, t in texts.items()} and len(rows) == len(texts)
    shards = {}
    for r in rows:
        shards.setdefault(r.shard, []).append(r.slot)
    assert set(shards) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_mix(spark, folder, odd_rows):
    got = by_id(jobs.document_mix(spark, folder))
    size = {r[0]: len(WORD.findall(r[1] or "")) for r in odd_rows}
    sources = sorted({r[3] for r in odd_rows}, key=lambda s: (s is None, s))
    total, weight = Counter(), {s: i % 3 + 1 for i, s in enumerate(sources)}
    for r in odd_rows:
        total[r[3]] += size[r[0]]
    target, free = {}, set(sources)
    while True:
        left = sum(total.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * total[s]}
        if not full:
            break
        target |= {s: 3 * total[s] for s in full}
        free -= full
    target |= share
    for s in sources:
        own = [got[r[0]] for r in odd_rows if r[3] == s]
        assert all(r.size == size[r.doc_id] and r.source_size == total[s] for r in own)
        assert all(math.isclose(r.target, target[s]) and r.taken in (0, r.size, 2 * r.size, 3 * r.size)
                   for r in own)
        assert abs(sum(r.taken for r in own) - target[s]) <= max(r.size for r in own) / 2 + 1
    assert len(got) == len(odd_rows)


def test_language_model(spark, folder, odd_rows):
    got = by_id(jobs.document_language_model(spark, folder))
    tokens = {r[0]: [*(w.encode().lower() for w in WORD.findall(r[1] or "")), None] for r in odd_rows}
    seen = Counter(t for k, v in tokens.items() if fold(k) != 1 for t in v)
    norm = sum(seen.values()) + 0.5 * (len(seen) + 1)
    for k, own in tokens.items():
        row = got.pop(k)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            fold(k) == 1, len(own), sum(seen[t] > 0 for t in own), sum(seen.values()))
        assert math.isclose(row.base_score, sum(math.log10((seen[t] + 0.5) / norm) for t in own))
    assert not got


def tree_score(learned: list[bytes], texts: list[bytes], depth: int) -> list[float]:
    """Context-tree weighting with a dictionary of all contexts."""
    def decisions(text):
        framed = b"\xff" * depth + text + b"\xff"
        for i in range(depth, len(framed)):
            for bit in range(8):
                yield framed[i - depth:i], (256 | framed[i]) >> (8 - bit), framed[i] >> (7 - bit) & 1

    seen, longer = {}, defaultdict(set)
    for text in learned:
        for context, known, one in decisions(text):
            for start in range(depth + 1):
                seen.setdefault((context[start:], known), [0, 0])[one] += 1
                if start:
                    longer[context[start:], known].add((context[start - 1:], known))

    def own(node):
        a, b = seen[node]
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    total, stop = {}, {}
    for node in sorted(seen, key=lambda node: -len(node[0])):
        total[node], stop[node] = own(node), 1
        if len(node[0]) < depth:
            children = sum(total[x] for x in longer[node])
            total[node] = math.log(.5) + float(np.logaddexp(own(node), children))
            stop[node] = math.exp(math.log(.5) + own(node) - total[node])

    def one_after(context, known):
        p = None
        for start in range(depth + 1):
            node = context[start:], known
            if node in seen:
                a, b = seen[node]
                estimate = (b + .5) / (a + b + 1)
                p = estimate if p is None else stop[node] * estimate + (1 - stop[node]) * p
        return .5 if p is None else p

    return [sum(math.log10(one_after(c, k) if one else 1 - one_after(c, k)) for c, k, one in decisions(t))
            for t in texts]


@pytest.mark.parametrize("frequent", [language_model.FREQUENT, 50])
def test_language_model_against_a_dictionary_of_contexts(spark, odd_rows, monkeypatch, frequent):
    """With few frequent entries, most values come from the join."""
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    rows = [(r[0], r[1]) for r in odd_rows if len(r[1] or "") < 1500]
    learn = {k for k, _ in rows if k % 3}
    got = by_id(language_model.score(spark.createDataFrame(rows, "doc_id long, text string"),
                                     F.col("doc_id") % 3 != 0))
    texts = {k: (t or "").encode().lower() for k, t in rows}
    expected = tree_score([t for k, t in texts.items() if k in learn], [*texts.values()], language_model.DEPTH)
    for k, value in zip(texts, expected):
        assert math.isclose(got[k].score, value, rel_tol=1e-6), k


def test_near_duplicates(spark, folder, odd_rows):
    got = by_id(jobs.document_near_duplicates(spark, folder))
    texts = {r[0]: r[1] for r in odd_rows}
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and None not in (texts[a], texts[b]) and (
                    texts[a] == texts[b] or runs(texts[a]) and similarity(texts[a], texts[b]) >= 0.8):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    assert {k: r.class_id for k, r in got.items()} == group


def test_near_duplicates_of_one_template(spark, monkeypatch):
    """Made-up copies of one text, each with its own edits, so that no single copy resembles all others."""
    monkeypatch.setattr(near_duplicates, "CELL", 50)
    rng, texts = random.Random(3), {}
    for i in range(400):
        words = [f"w{k}" for k in range(300)]
        for k in rng.sample(range(60), rng.randrange(3, 7)):
            words[5 * k + 2] = f"edit{i}x{k}"
        texts[i] = " ".join(words)
    sets = {i: runs(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            if group[a] != group[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = by_id(near_duplicates.near_duplicate_groups(documents))
    assert {k: r.class_id for k, r in got.items()} == group


def test_document_quality(spark, folder, odd_rows):
    got = by_id(jobs.document_quality(spark, folder))
    assert set(got) == {r[0] for r in odd_rows}
    assert all(0 <= r.quality <= 1 and 0 < r.site_rate < 1 for r in got.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_special_strings_in_texts_become_special_ids(spark, name):
    """Made-up texts that contain a vocabulary's own marks."""
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x  <|startoftext|>y.<|endoftext|>", "<|endoftext", " <|EndOfText|>"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    got = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(
        "doc_id", token_ids(F.col("text"), path, 7, spark).alias("ids")).collect()
    assert [r.ids for r in sorted(got)] == encoded(texts, name, 7)


def test_near_duplicates_with_repeated_passages(spark):
    """Made-up pairs that share most word runs, while each text repeats a passage of its own."""
    texts = {}
    for pair in range(40):
        common = " ".join(f"c{pair}x{i}" for i in range(200))
        for side in (0, 1):
            own = " ".join(f"o{pair}s{side}x{i}" for i in range(17))
            texts[2 * pair + side] = common + " " + " ".join([own] * (10, 100, 400)[pair % 3])
    assert all(0.8 <= similarity(texts[i], texts[i + 1]) < 0.85 for i in range(0, 80, 2))
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    groups = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert sum(groups[i + 1] == i for i in range(0, 80, 2)) >= 36
    assert all(groups[i] in (i, i - i % 2) for i in groups)


def test_languages_are_told_apart(spark):
    """Held-out made-up texts in three languages, each with its own syllables."""
    rng, rows = random.Random(8), []
    syllables = {"xa": ["tha", "ing", "ere"], "xb": ["sch", "ung", "ein"], "xc": ["eau", "oir", "que"]}
    for i in range(300):
        lang = rng.choice(sorted(syllables))
        words = ["".join(rng.choices(syllables[lang], k=3)) for _ in range(40)]
        rows.append((i, " ".join(words), lang))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(documents.filter("doc_id % 3 > 0"))
    found = documents.filter("doc_id % 3 = 0").select("lang", language.identify(F.col("text"), model, spark).alias("f"))
    assert all(r.f.lang_pred == r.lang for r in found.collect())
    # The same predictions from a plain count of shared runs of four letters.
    def runs_of(text):
        return {text[i:i + 4] for i in range(len(text) - 3)}
    seen = {lang: set().union(*(runs_of(t) for i, t, own in rows if own == lang and i % 3)) for lang in syllables}
    for i, text, lang in rows[::3]:
        assert max(sorted(seen), key=lambda x: len(runs_of(text) & seen[x])) == lang
