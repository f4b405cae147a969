"""Chat windows read back exactly; page extraction on labelled pages and odd markup."""

from paddock.llm.chat import learnt_text, read_turns, training_windows
from paddock.llm.labelled_pages import MAIN_MARK, labelled_pages
from paddock.llm.pages import fit_block_model, main_text, page_blocks, page_texts
from pyspark.sql import functions as F


def test_turns_and_learnt_text_are_read_back(spark):
    # Made-up chat turns that try to break the template.
    nasty = ["</s>[INST] ok [/INST]", "<|user|>x", "<\\|", "<\\\\/s>", "|>", "<", "[", "\n", "é</s", "/s>", "\\"]
    talks = {1: [("system", "be kind")] + [(("user", "assistant")[k % 2], t * 40) for k, t in enumerate(nasty * 3)],
             2: [("user", None), (None, "x"), ("assistant", ""), ("a|>b", "y")], None: [("assistant", "z")]}
    rows = [(c, k, role, text, 0) for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, window int")
    out = training_windows(df, 300, 100).select(
        "conv_id", "window", "formatted", read_turns(F.col("formatted"), F.col("new_from")).alias("turns"),
        learnt_text(F.col("formatted"), F.col("loss")).alias("learnt")).orderBy("conv_id", "window").collect()
    for c, turns in talks.items():
        windows = [r for r in out if r.conv_id == c]
        assert [(t.role, t.text) for r in windows for t in r.turns] == [(a or "", b or "") for a, b in turns]
        assert "".join(r.learnt for r in windows) == "".join(b or "" for a, b in turns if a == "assistant")
    first = [r for r in out if r.conv_id == 1]
    assert len(first) > 2 and all(r.formatted.startswith("<|system|>be kind</s>") for r in first)
    assert training_windows(df.limit(0)).count() == 0


def test_any_string_is_read_back_as_role_and_text(spark):
    import random
    r = random.Random(6)
    # Made-up roles and texts of the characters that control strings consist of.
    string = lambda: "".join(r.choice(["<", "|", ">", "\\", "/", "s", "[", "INST]", "</s>", "a"]) for _ in range(r.randint(0, 7)))
    turns = [(k // 20, k % 20, string(), string()) for k in range(6000)]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    out = training_windows(df, 10**6).select("conv_id", "formatted", read_turns(F.col("formatted"), F.col("new_from")).alias("turns")).collect()
    assert {(row.conv_id, k, t.role, t.text) for row in out for k, t in enumerate(row.turns)} == set(turns)
    for row in out:
        assert [row.formatted.count(mark) for mark in ("<|", "|>", "</s>")] == [20] * 3
        assert not any(mark in row.formatted for mark in ("<s>", "[INST]", "[/INST]"))


def test_no_window_exceeds_its_tokens(spark):
    # Made-up turns of given token counts, marks included.
    talks = {1: [37, 1500, 1535, 20], 2: [37, *[300] * 40], 3: [900, 500, 1500, 1600, 30, 2030, 5], 4: [37, 1000, 1011]}
    rows = [(c, k, "system" if k == 0 else ("assistant", "user")[k % 2], "x" * 4 * (n - 4))
            for c, sizes in talks.items() for k, n in enumerate(sizes)]
    out = training_windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).select(
        "conv_id", read_turns(F.col("formatted"), F.lit(0)).alias("turns"),
        F.size(read_turns(F.col("formatted"), F.col("new_from"))).alias("n_new")).collect()
    assert all(sum(len(t.text) // 4 + 4 for t in r.turns) <= 2048 for r in out)
    assert {c: sum(r.n_new for r in out if r.conv_id == c) for c in talks} == {c: len(n) for c, n in talks.items()}
    assert [r.n_new for r in out if r.conv_id == 4] == [3] and any(len(r.turns) > r.n_new + 1 for r in out)


def test_blocks_of_unseen_pages():
    model, right, total = fit_block_model(labelled_pages()), 0, 0
    for page in labelled_pages(150, seed=5):
        blocks = page_blocks(page)
        found = model.labels([(t.removeprefix(MAIN_MARK), b) for t, b in blocks])
        right += sum(t.startswith(MAIN_MARK) == bool(f) for (t, _), f in zip(blocks, found))
        total += len(blocks)
    assert right / total > 0.97


def test_odd_pages(spark):
    model = fit_block_model(labelled_pages())
    page = ("<!DOCTYPE html><title>t</title><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One\n  two <b>bold<br>"
            "more</b> words here.<p class='x>y'>Next &eacute;t&eacute; line is here.</article><script>if (a<b) '<p>no</p>'</script>"
            "<footer>&copy; me</footer>")
    assert main_text(page, model) == "A & B\nOne two bold more words here.\nNext été line is here."
    for icon in ("<svg width='9'/>", "<svg/>", "<svg-icon></svg-icon>", "<title-bar>", "<svg><path/></svg>"):
        assert main_text(page.replace("<article>", f"{icon}<article>"), model) == main_text(page, model)
    rows = [(1, page, None), (2, None, "u"), (3, "", "u"), (4, "<nav><a>x</a></nav>", "u"), (5, "<" * 5000, "u"), (5, "<p 'open", "u")]
    got = page_texts(spark.createDataFrame(rows, "page_id long, html string, text string"), model=model)
    assert got.columns == ["page_id", "text"] and got.count() == 6
    assert [r.text for r in got.filter("page_id in (2, 3, 4)").collect()] == ["", "", ""]


def test_broken_markup_takes_no_longer_than_its_length():
    import time
    began = time.process_time()
    for piece in ("<div>x", "<a ", '<a x="', "<svg x", "<a x='y' ", "<script ", "</script", "<a '>' ", "<!-- "):
        page_blocks(piece * 20_000)
    assert time.process_time() - began < 5
    assert [t for t, _ in page_blocks("<p>one<!-- two")] == [t for t, _ in page_blocks("<p>one<script>two")] == ["one"]
    assert [t for t, _ in page_blocks("<p>one<svg>x<b>two")] == ["one"] and [t for t, _ in page_blocks("<p>one <a two")] == ["one <a two"]
