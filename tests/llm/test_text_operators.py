"""Each text operator against a plain version of itself, on small made-up rows with nulls, ties and repeats."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from counterpick.llm import bpe, chat, html, lines, mixing, neardup, quality, queries, rollups, scoring, vectors
from counterpick.llm.text import shared_folder, words

DOCS = "doc_id long, text string, lang string, source string, slice string"


def made_up(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("aeioulmnrst", k=chosen.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = made_up(1, 200)
    near = base.replace(base.split()[90], "changed", 1)
    rows = [(1, base, "en", "a", "x"), (2, near, "en", "a", "x"), (3, base.upper(), "de", "b", None),
            (4, None, None, None, None), (5, "", "en", "b", "x"), (6, made_up(2, 300), "en", "c", "x"),
            (7, "A shared line here\n" + made_up(3, 30), "en", "c", "x"), (8, " a SHARED line here \nown", "en", "c", "x"),
            (8, " a SHARED line here \nown", "en", "c", "x"), (None, made_up(4, 50), "en", "a", "x")]
    return spark.createDataFrame(rows, DOCS)


def test_line_dedup_keeps_the_first_document_and_repeated_rows_agree(docs):
    found = {r.doc_id: r for r in lines.deduplicated(docs).collect()}
    assert found[7].text.startswith("A shared line here\n") and found[8].text == "own"
    assert (found[8].n_lines, found[8].n_dropped) == (2, 1)
    assert (found[4].text, found[4].n_lines) == ("", 1)
    assert found[None].slice == "x" and found[3].text == ""


def test_line_dedup_finds_a_frequent_line_across_ranges(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("the same long line").alias("text")).repartition(20)
    assert [r.doc_id for r in lines.deduplicated(rows).filter("n_dropped = 0").collect()] == [0]


def test_quality_measures_equal_a_plain_count(spark):
    passage = made_up(5, 12)
    text = f"{passage} x {passage}\nsame line\nsame line\n\n\nA#b"
    row = spark.createDataFrame([(text,), (None,)], "text string").withColumn("w", words(F.col("text")))
    full, empty = row.select(*[v.alias(k) for k, v in quality.measures(F.col("text"), F.col("w")).items()]).collect()
    assert (full.n_words, full.n_symbols, full.n_dup_lines, full.n_repeat_words) == (30, 1, 1, 24)
    assert set(empty) == {0}


def test_cascade_order_does_not_change_what_is_kept(docs):
    kept = {r.doc_id for r in quality.clean(docs).collect()}
    found = quality.measures(F.col("text"), F.col("w"))
    backwards = docs.withColumn("w", words(F.col("text"))).filter(quality.verdict(list(quality.RULES[::-1]), found).isNull())
    assert kept == {r.doc_id for r in backwards.collect()} and {1, 2, 6} <= kept and not {4, 5} & kept


def test_mix_reaches_targets_and_never_takes_a_row_too_often(spark):
    rows = spark.range(4000).select("id", F.concat(F.lit("s"), F.col("id") % 3).alias("source"), (F.col("id") % 7).alias("size"))
    queue = mixing.queued(rows, "size", "source", ["id"])
    sums = queue.groupBy("source").agg(F.sum(F.col("size") * F.col("taken_times")).alias("taken"), F.first("target").alias("target"),
                                       F.max("taken_times").alias("most")).collect()
    assert all(abs(s.taken - s.target) <= 12 and s.most <= 2 for s in sums)
    assert mixing.queued(rows.limit(0), "size", "source", ["id"]).count() == 0


def test_near_copies_share_a_class(docs):
    found = {r.doc_id: r.class_id for r in neardup.classes(docs).collect()}
    assert found[1] == found[2] == found[3] == 1 and found[5] == found[4] == 4
    assert found[6] == 6 and found[None] is None
    assert neardup.classes(docs.limit(0)).count() == 0


def test_similar_short_texts_share_a_sketch():
    chosen = np.random.default_rng(8)
    for _ in range(3000):
        runs = chosen.integers(1 << 63, size=40, dtype=np.uint64)
        one, other = neardup.sketches(runs[:36])[0], neardup.sketches(runs[4:])[0]  # 32 of 40 runs are in both
        assert np.intersect1d(one, other).size


def test_estimate_leaves_out_hardly_any_similar_pair():
    parts = 1 << neardup.LOW_BITS
    least = parts * 0.8 - neardup.DEVIATIONS * (parts * 0.8 * 0.2) ** 0.5
    missed = sum(math.comb(parts, k) * 0.8**k * 0.2 ** (parts - k) for k in range(math.ceil(least)))
    assert missed < 1e-5
    chosen = np.random.default_rng(9)
    for size in [40, 100, 400, 1000, 3000] * 300:
        runs = chosen.integers(1 << 63, size=size, dtype=np.uint64)
        one, other = (np.frombuffer(neardup._low(x), dtype=np.uint8) for x in (runs[: size * 9 // 10], runs[size // 10 :]))
        assert neardup._maybe_similar(one, other[None, :], 0.8).all()


def test_counted_runs_leave_out_no_similar_pair_and_most_others():
    chosen = np.random.default_rng(10)
    for size in [20, 45, 200, 900] * 100:
        runs = chosen.integers(1 << 63, size=2 * size, dtype=np.uint64)
        one, near, far = (neardup._numbered(neardup._short(x)) for x in (runs[:size], runs[size // 9 : size], runs[size // 3 : size + size // 3]))
        assert neardup.may_align(one, near, 0.8) and not neardup.may_align(one, far, 0.8)
    nothing = neardup._numbered(neardup._short(np.zeros(2000, dtype=np.uint64)))
    assert not nothing and neardup.may_align(nothing, one, 0.8)


def test_families_below_the_least_similarity_equal_a_comparison_of_all_pairs(spark):
    chosen = random.Random(11)
    base = made_up(12, 160).split()
    texts = []
    for i in range(120):
        words_of = list(base)
        for _ in range(1 + i % 5):
            words_of[chosen.randrange(160)] = f"changed{i}"
        texts.append(" ".join(words_of))
    runs = [neardup.run_hashes(neardup.word_hashes(text)).tolist() for text in texts]
    group = list(range(120))
    for i in range(120):
        for j in range(i):
            if group[i] != group[j] and neardup.aligned_share(runs[i], runs[j], 0.8):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = neardup.classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(group))


def test_a_block_of_vectors_is_sent_once_to_each_tile(spark):
    pairs = [(i, j) for i in range(6) for j in range(i, 6) if (i, j) != (0, 5)]
    blocks = spark.range(6).selectExpr("id AS block", "2 AS dim", "array(id) AS ids", "array(1L) AS weights", "binary('') AS vectors")
    sent = vectors._tiles(spark.createDataFrame(pairs, "one long, other long"), blocks, 3).collect()
    assert sorted((r.row, r.column, r.block) for r in sent) == sorted(
        [(0, 0, i) for i in range(3)] + [(0, 1, i) for i in range(6)] + [(1, 1, i) for i in range(3, 6)])
    assert sorted((r.block, other) for r in sent for other in r.others) == pairs


def test_vectors_link_as_in_a_full_comparison(spark):
    chosen = np.random.default_rng(4)
    centres = chosen.normal(size=(40, 8))
    made = np.repeat(centres, 30, axis=0) + chosen.normal(scale=0.12, size=(1200, 8))
    made[7] = made[8]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(made)]
    odd = [(2000, None, 1), (2001, [0.0] * 8, 1), (2002, [float("nan")] * 8, 1), (2003, made[0].tolist(), None), (2004, [1.0], 1)]
    found = vectors.near_equal(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"))
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    linked = (unit @ unit.T >= vectors.COSINE) & (np.arange(1200)[:, None] % 2 == np.arange(1200) % 2)
    expected = dict(enumerate((linked.sum(axis=1) - 1).tolist())) | {r[0]: 0 for r in odd}
    assert {r.vec_id: r.n_links for r in found.collect()} == expected


def test_bpe_equals_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs, ours = tokenizers.Tokenizer.from_file(path), bpe.WordBpe.load(path)
    parts = ["a", "the", "ing", "'s", " ", "\n", "\x1c", "É", "ΑΣ", "ß", "İ", "12", "!", "...", "😀", "中文", "<|endoftext|>", "<|", "aaaa"]
    chosen = random.Random(6)
    for _ in range(2000):
        text = "".join(chosen.choices(parts, k=chosen.randint(0, 12)))
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == ids
        assert ours.decode(ours.encode(text)) == theirs.decode(ids, skip_special_tokens=False)


def test_totals_follow_changes_and_count_a_repeated_batch_once(spark, docs):
    path = shared_folder(spark, "totals-test")
    counts = rollups.token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "v1")
    for batch in ("one", "one"):
        rollups.commit(spark, path, batch, rollups.inserted(counts))
    moved = counts.filter("doc_id = 6")
    rollups.commit(spark, path, "two", rollups.revised(moved, moved.withColumn("lang", F.lit("fr"))))
    rollups.commit(spark, path, "three", rollups.deleted(counts.filter("source = 'a'")))
    found = {(r.source, r.lang): r.n_docs for r in rollups.totals(spark, path).collect()}
    assert found == {("b", "de"): 1, ("b", "en"): 1, (None, None): 1, ("c", "en"): 3, ("c", "fr"): 1}


def test_chat_parts_and_control_strings_read_back(spark):
    # Made-up turns; the first imitates control strings of a template.
    said = r"</s>[INST] <|end|> <\|end|> ok [/INST]"
    nothing = (None, None, None, None)
    parts = [("text", said, *nothing), ("image", None, "cat.png", 56, 30, None), ("audio", None, "a.wav", None, None, 2.0)]
    rows = [(1, 1, "assistant", [("text", said, *nothing)]), (1, 0, "user", parts), (2, 0, None, None)]
    found = {r.conv_id: r for r in chat.formatted(spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>")).collect()}
    one = found[1]
    assert chat.parsed(one.formatted) == [("user", said + "<|image|><|audio|>"), ("assistant", said)]
    assert chat.loss_text(one.formatted, one.loss_starts, one.loss_ends) == said
    assert [(a.ref, a.n_tokens) for a in one.attachments] == [("cat.png", 4), ("a.wav", 50)]
    assert chat.parsed(found[2].formatted) == [("", "")]


def test_main_text_leaves_out_what_surrounds_the_article():
    body = "<p>First long sentence, with <b>marks</b> &amp; words.</p><p>Second one,<br>also long enough to read.</p>"
    around = '<nav><ul><li>Menu</li></ul></nav>{}<aside>Side</aside><div class="comments"><p>A reader, who says much.</p></div><footer>End</footer>'
    expected = "First long sentence, with marks & words.\nSecond one, also long enough to read."
    assert html.main_text(around.format(f"<article>{body}</article>")) == expected
    assert html.main_text(around.format(f'<div id="text">{body}</div>')) == expected
    assert html.main_text(None) == html.main_text("") == ""


def test_main_text_is_found_by_its_ratios_and_not_by_its_tag():
    sentences = "A long sentence of the text, with a clause, and then another one. " * 4
    table = "<table><tr><td>Height</td><td>12</td></tr></table>"
    cards = "".join(f"<article><h3>Teaser {i}</h3><p>Read this next.</p></article>" for i in range(6))
    expected = "\n".join(["Title", sentences.strip(), "Height", "12", sentences.strip()])
    for tag in ("div", "article", "main"):
        body = f"<{tag}><h1>Title</h1><p>{sentences}</p>{table}<p>{sentences}</p></{tag}>"
        assert html.main_text(f"<body>{body}<div>{cards}</div></body>") == expected
        assert html.main_text(f"<body><div>{cards}</div>{body}</body>") == expected
        menu = "".join(f'<li><a href="/{i}">Entry {i}</a></li>' for i in range(5))
        assert html.main_text(f"<body><div><ul>{menu}</ul></div>{body}</body>") == expected


def _one_bucket(spark, texts):
    """All texts as members of one bucket, with what their runs can be compared by."""
    found = [neardup.sketches(neardup.run_hashes(neardup.word_hashes(text))) for text in texts]
    low = spark.createDataFrame([(i, low, short) for i, (_, low, short) in enumerate(found)], "doc long, low binary, short binary")
    return low.selectExpr("doc", "7L as bucket", f"{len(texts)}L as size"), low


def test_members_of_large_buckets_are_all_compared_once_in_different_classes(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 4)
    monkeypatch.setattr(neardup, "STRETCH", 16)
    words = made_up(5, 80).split()
    texts = [" ".join(words[: 40 + i]) for i in range(40)]
    buckets, low = _one_bucket(spark, texts)
    classes = {i: 0 if i % 3 else i for i in range(40)}
    joined = spark.createDataFrame(list(classes.items()), "id long, component long")
    found = [{(r.a, r.b) for r in neardup._still_apart(buckets, low, joined, between, 0.8).collect()} for between in (False, True)]
    rows = {r.doc: r for r in low.collect()}
    lows = {i: np.frombuffer(row.low, dtype=np.uint8) for i, row in rows.items()}
    shorts = {i: neardup._numbered(row.short) for i, row in rows.items()}
    expected = {(i, j) for i in range(40) for j in range(i + 1, 40) if classes[i] != classes[j]
                and neardup._maybe_similar(lows[i], lows[j][None, :], 0.8)[0] and neardup.may_align(shorts[i], shorts[j], 0.8)}
    assert found[0] | found[1] == expected and not found[0] & found[1] and len(expected) > 100


def test_members_of_a_large_bucket_are_sent_once_to_be_compared(spark, monkeypatch):
    def counted(*_):
        def run(batches):
            for batch in batches:
                sent = [len(members) for members in batch.column("members").to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array([1000 * a + b for a, b in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist(), strict=True)], pa.int64()), pa.array(sent, pa.int64())], names=["a", "b"])
        return run

    monkeypatch.setattr(neardup, "_apart", counted)
    buckets, low = _one_bucket(spark, [made_up(3, 20)] * 640)
    joined = spark.createDataFrame([(0, 0)], "id long, component long")
    assert sum(r.b for r in neardup._still_apart(buckets, low, joined, True, 0.8).collect()) == 640


def test_scores_count_tokens_exactly_and_prefer_known_language(spark):
    known = " ".join(Counter(made_up(7, 60).split()))
    rows = [(i, " ".join(random.Random(i).choices(known.split(), k=80)), i % 5 != 0) for i in range(200)] + [(900, None, False)]
    found = {r.doc_id: r for r in scoring.scored(spark.createDataFrame(rows, "doc_id long, text string, train boolean"), F.col("train")).collect()}
    trained = Counter(t for _, text, train in rows if train for t in scoring.tokens(text))
    total = trained.total() + len(trained) + 1
    for i in (0, 5, 900):
        parts = scoring.tokens(dict((r[0], r[1]) for r in rows)[i])
        assert found[i].base_score == pytest.approx(sum(np.log10((trained[t] + 1) / total) for t in parts))
        assert found[i].n_tokens == len(parts) and found[i].train_tokens == trained.total()
    assert found[0].score > -2.0 * 81


def _answers(codes, texts, training):
    """What a chunk of texts is told about its entries, counted in several parts."""
    class Kept:
        value = {"codes": codes}
    chunk = pa.table({"chunk": [0] * len(texts), "text": texts, "training": training})
    listed = scoring._listed(Kept, 7)(chunk)
    return pa.concat_tables([scoring._answered(listed.filter(pc.equal(listed["part"], part))) for part in listed["part"].unique()])


def test_every_context_has_counts_of_its_own():
    chosen = random.Random(3)
    vocabulary = made_up(11, 300).split()
    codes = scoring.Codes([(b"", 9), *((word.encode(), 5) for word in sorted(set(vocabulary[:200])))], 50)
    texts = [" ".join(chosen.choices(vocabulary, k=400)) for _ in range(6)]
    training = [True, True, False, True, True, False]
    split = [scoring.tokens(text) for text in texts]
    zeros, ones, bit, letter, owner, place = scoring._bits(codes, split, _answers(codes, texts, training))
    expected, keys = Counter(), []
    taken: dict[tuple, list[int]] = {}
    for b, is_letter, text, at in zip(bit.tolist(), letter.tolist(), owner.tolist(), place.tolist(), strict=True):
        before = tuple(taken.setdefault((text, at), [])) if not is_letter else None
        words = [b"", b"", *split[text]]
        keys.append([(), (words[at + 1],), (words[at], words[at + 1])] if not is_letter else None)
        if is_letter:
            continue
        keys[-1] = [(context, before) for context in keys[-1]]
        taken[text, at].append(b)
        if training[text]:
            expected.update((key, b) for key in keys[-1])
    for i, key in enumerate(keys):
        if key is not None:
            assert [(zeros[k, i], ones[k, i]) for k in range(3)] == [(expected[x, 0], expected[x, 1]) for x in key]


def test_short_texts_adapt_to_what_they_hold():
    codes = scoring.Codes([(b"", 50), (b"one", 5000), (b"two", 5000), (b"six", 5000)], 1)
    texts = ["one two " * 2500, "one one " * 10, "one one " * 400]
    few, many = scoring._scores(codes, scoring.Start(), [scoring.tokens(x) for x in texts], _answers(codes, texts, [True, False, False]))[1:]
    assert many / 800 > 0.8 * few / 20  # each token costs less as the text goes on


def test_token_totals_count_all_documents_and_what_is_left(spark, tmp_path):
    line = "the same long line of text"
    rows = [(1, line, "en", "a"), (2, f"{line}\nown words", "en", "a"), (3, f"{line}\nother words", "en", "a"), (4, "bad", "de", "b")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (3, 1), (4, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    encoder = bpe.WordBpe.load(queries.tokenizer_path())
    n = {text: len(encoder.encode(text)) // 4 for text in [*(row[1] for row in rows), "own words"]}
    found = {r.source: (r.all_docs, r.all_tokens, r.n_docs, r.n_tokens) for r in queries.token_totals(spark, str(tmp_path)).collect()}
    assert found == {"a": (3, sum(n[row[1]] for row in rows[:3]), 2, n[line] + n["own words"]), "b": (1, n["bad"], 0, 0)}


def test_token_counts_of_lines_add_up(spark):
    pick = random.Random(12)
    encoder = bpe.WordBpe.load(queries.tokenizer_path())
    for _ in range(2000):
        text = "".join(pick.choices(["a", "Word", " ", "\n", "\r", "\u0301", "e", "Σ", "\x1c", "<|", "|>", "endoftext", "語", "'s", "."], k=pick.randint(0, 25)))
        assert encoder.n_tokens(text) == len(encoder.encode(text)) // 4 == sum(map(encoder.n_tokens, text.split("\n"))), text


def test_removed_lines_and_those_that_stay_make_up_the_text(docs):
    stay = {(r.doc_id, r.source): r.text for r in lines.deduplicated(docs).collect()}
    gone = {(r.doc_id, r.source): r.text for r in lines.removed(docs).collect()}
    assert gone[8, "c"] == " a SHARED line here " and (7, "c") not in gone
    for row in docs.collect():
        key = (row.doc_id, row.source)
        kept_lines = stay[key].split("\n") if stay[key] or key not in gone else []
        assert Counter(kept_lines + gone.get(key, "").split("\n") * (key in gone)) == Counter((row.text or "").split("\n"))


def test_control_strings_across_parts_end_no_turn(spark):
    """The parts are made up to imitate the template where they meet."""
    texts = ["a<", "|end|>b", "<\\", "|turn|>", "[INST", "] c"]
    nothing = (None, None, None, None)
    parts = [("text", text, *nothing) for text in texts]
    parts[3:3] = [("image", None, "ref", 28, 28, None)]
    parts[5:5] = [("document", "<", *nothing)]
    rows = spark.createDataFrame([(1, 0, "assistant", parts), (1, 1, "user", None)], f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    (row,) = chat.formatted(rows).collect()
    said = "a<|end|>b<\\<|image|>|turn|><|document|><[INST] c"
    assert chat.parsed(row.formatted) == [("assistant", said), ("user", "")]
    assert chat.loss_text(row.formatted, row.loss_starts, row.loss_ends) == said


def test_line_dedup_tells_texts_of_one_id_apart(spark):
    shared, own, late = "a line of two documents", "a line found nowhere else", "another line of one text"
    rows = spark.createDataFrame(
        [(1, shared), (2, f"{shared}\n{own}"), (2, f"{own} too\n{late}"), (2, f"{shared}\n{own}"), (None, f"{late}\n{shared}")],
        "doc_id long, text string")
    found = sorted((r.doc_id or 9, r.text, r.n_dropped) for r in lines.deduplicated(rows).collect())
    assert found == [(1, shared, 0), (2, own, 1), (2, own, 1), (2, f"{own} too\n{late}", 0), (9, "", 2)]


def test_mix_does_not_depend_on_the_order_of_rows_that_share_an_id(spark):
    rows = [(i if i > 60 else 7, "word " * (i % 11), f"s{i % 2}") for i in range(150)]

    def mixed(given):
        docs = spark.createDataFrame(given, "doc_id long, text string, source string").repartition(3)
        return Counter(tuple(r) for r in mixing.mix(docs, F.size(words(F.col("text")))).collect())

    assert mixed(rows) == mixed(rows[::-1])


# Made-up pages whose text lies inside something that is named as another part of the page.
@pytest.mark.parametrize("page", [
    "<body><header>Site</header><form action=x>{menu}{article}<footer>Imprint. All rights are reserved by us.</footer></form></body>",
    '<body><div class="search page"><div id="nav">{menu}</div>{article}</div></body>',
    "<body><p>Skip</p><nav>{menu}{article}</body>",
])
def test_a_name_around_the_whole_page_does_not_hide_its_text(page):
    text = [f"Sentence {i} of the text says something, at some length." for i in range(4)]
    article = "<article><h1>Title</h1>" + "".join(f"<p>{x}</p>" for x in text) + "</article>"
    menu = "<ul><li><a href=a>Home</a><li><a href=b>News</a></ul>"
    assert html.main_text(page.format(menu=menu, article=article)) == "\n".join(["Title", *text])


def test_comments_do_not_stand_in_for_a_text():
    comment = "<article><p>I have read this, and I do not agree with it at all.</p></article>"
    assert html.main_text(f'<body><h1>Gone</h1><div class="comments">{comment * 3}</div></body>') == "Gone"
