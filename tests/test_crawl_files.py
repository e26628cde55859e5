"""A crawl written to files and read back, on made-up rows."""

import random

from grumble.sources import crawl_files


def texts(rng, n):
    parts = ["a", " ", "\n", "\r", "\r\n", '"', '""', "\\", "\\n", "\\\\", ",", "é", "😀", "'", "null", "{", "]", "\t", "#", " "]
    return [None, "", " ", '"', "\\", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(n - 5))]


def made(spark):
    rng = random.Random(3)
    reviews = [(f"r{i}", f"u{i % 7}", f"place-{i % 5}", rng.choice(["4.0", None, ""]), text, None, "1/2/2018") for i, text in enumerate(texts(rng, 120))]
    businesses = [(f"b{i}", f"place-{i % 4}", text, 3.5, 10, "$$", ["Thai", text], "Rome", "00100" if i % 2 else None) for i, text in enumerate(texts(rng, 40))]
    users = [(f"u{i}", text, text) for i, text in enumerate(texts(rng, 80))]
    locations = [(" 00100 ",), ("a\nb",), ("",)]
    rows = (reviews, businesses, users, locations)
    return rows, [spark.createDataFrame(x, s) for x, s in zip(rows, (crawl_files.REVIEW, crawl_files.BUSINESS, crawl_files.USER, "location string"))]


def by_text(rows):
    return sorted(map(tuple, rows), key=repr)


def test_files_lose_nothing(spark, tmp_path):
    rows, frames = made(spark)
    crawl_files.write_crawl(str(tmp_path / "crawl"), *frames)
    crawl = crawl_files.read_crawl(spark, str(tmp_path / "crawl"))
    assert by_text(crawl.reviews.collect()) == by_text(rows[0])
    assert by_text(crawl.businesses.collect()) == by_text(rows[1])
    assert by_text(crawl.users.collect()) == by_text(rows[2])
    assert by_text(crawl.locations.collect()) == by_text([(" 00100 ",), ("a b",), ("",)])
    assert crawl.unreadable.collect() == []
    names, places = dict((u, n) for u, n, _ in rows[2]), {}
    for b in rows[1]:
        places[b[1]] = min(places.get(b[1], b), b, key=lambda x: x[0])
    nowhere = (None,) * 9
    expected = [(r[0], r[1], names[r[1]], r[2], places.get(r[2], nowhere)[0], places.get(r[2], nowhere)[2], r[3], r[4],
                 places.get(r[2], nowhere)[8] == "00100") for r in rows[0]]
    assert by_text(crawl_files.crawl_reviews(crawl).collect()) == by_text(expected)


def test_damaged_lines_are_set_aside(spark, tmp_path):
    _, frames = made(spark)
    folder = tmp_path / "crawl"
    crawl_files.write_crawl(str(folder), *frames)
    whole = crawl_files.read_crawl(spark, str(folder))
    counts = [x.count() for x in whole[:3]]
    # Deliberately damaged: arrays and objects that end early, a line with too many fields.
    damage = {"reviews": '[{"id":"x1","text":"cut o', "businesses": '{"id":"x2","name":', "users": 'x3,a,b,c,d'}
    for kind, line in damage.items():
        (folder / kind / "part-damaged.txt").write_text(line + "\n")
    crawl = crawl_files.read_crawl(spark, str(folder))
    assert {(x.kind, x.line) for x in crawl.unreadable.collect()} == set(damage.items())
    assert [x.count() for x in crawl[:3]] == counts
