import json
import os

from quarry.__main__ import jobs, main


def test_word_report_from_text_files(spark, scratch):
    src = os.path.join(scratch, "books")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("word Word word\n\nWoRd apple\n")
    out = os.path.join(scratch, "report")
    main(["word-report", "--input", src, "--out", out])
    words = spark.read.option("header", True).csv(f"{out}/words_csv")
    got = {r.word: (r.occurrences, r.representations) for r in words.collect()}
    assert got == {"word": ("4", "WoRd,Word,word"), "apple": ("1", "apple")}
    letters = spark.read.json(f"{out}/letters_json")
    assert letters.where("letter = 'w'").first().occurrences == 4
    totals = [json.loads(line) for p in os.listdir(f"{out}/totals_json") if p.endswith(".json")
              for line in open(os.path.join(out, "totals_json", p))]
    assert totals == [{"total_tokens": 5, "total_chars": 21}]


def test_pagerank_job_writes_csv_history(spark, scratch):
    src = os.path.join(scratch, "links.txt")
    with open(src, "w") as f:
        f.write("1 2\n2 3 4\n3 4\n4 1 5\n5 3\n")
    out = os.path.join(scratch, "ranks")
    main(["pagerank", "--input", src, "--out", out])
    hist = spark.read.option("header", True).csv(f"{out}/history_csv")
    assert hist.count() == 150


def test_jobs_are_listed(small_dir):
    names = jobs()
    assert {"word_stats_report", "crack_cipher_corpus", "pagerank_history", "spend_model_train"} <= set(names)
