"""Licenses of files against a plain search of every text for every wording."""

import re

from reelframe import jobs, schemas
from reelframe.plans.file_licenses import file_licenses


def words(text):
    return re.findall("[a-z0-9]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def stated(text, wordings):
    have, spans = words(text), set()
    for name, wanted in wordings:
        for i in range(len(have) - len(wanted) + 1 if wanted else 0):
            if have[i:i + len(wanted)] == wanted:
                spans.add((i, i + len(wanted), name))
    return sorted({n for a, b, n in spans if not any(c <= a and b <= d and d - c > b - a for c, d, _ in spans)})


def plain_licenses(files, wordings):
    wordings = [(name, words(text)) for name, text in wordings]
    own = {i: stated(text, wordings) for i, _, text in files}
    spoken = {}
    for i, path, _ in files:
        folder, _, name = path.rpartition("/")
        if re.fullmatch(r"(license|licence|copying)(\.txt|\.md)?", name.lower()):
            spoken.setdefault(folder, set()).update(own[i])
    out = {}
    for i, path, _ in files:
        found, source = own[i], None
        folder = path
        while not found and folder and source is None:
            folder = folder.rpartition("/")[0]
            if folder in spoken:
                found, source = sorted(spoken[folder]), folder
                break
        out[i] = (path, found, source)
    return out


def result(df):
    rows = df.collect()
    got = {r.file_id: (r.path, r.licenses, r.inherited_from) for r in rows}
    assert len(got) == len(rows)
    return got


def test_files_of_the_tables(spark, data_dir):
    for scale in ("sf0.01", "sf0.1", "odd"):
        folder = f"{data_dir}/{scale}"
        files = [tuple(r) for r in jobs.table(spark, folder, "files").collect()]
        wordings = [(r.license, r.wording) for r in jobs.table(spark, folder, "license_wordings").collect()]
        got = result(jobs.file_licenses(spark, folder))
        assert got == plain_licenses(files, wordings)
        assert scale == "odd" or sum(bool(v[1]) for v in got.values()) > len(files) / 4


def test_longest_wordings_and_nearest_folders(spark):
    # Made-up licenses and files.
    wordings = [("Oak", "use it freely"), ("Oak-plus", "Use it freely, and share it."), ("Elm", "ELM"), ("Ash", "use it freely"),
                ("None", " -- "), ("Fir", "a b a b"), ("Fir-2", "b a b a")]
    texts = {"LICENSE": "elm", "a.c": None, "x/a.c": "", "x/COPYING.md": "nothing known", "x/y/a.c": "// Use it\n// freely: and share it",
             "x/y/b.c": "use it freely and elm use it freely and share it", "x/y/license.txt": "use it freely", "x/y/Licence": "elms elm",
             "x/y/z/deep/a.c": "reuse it freely", "x/y/z/license_check.js": "", "x/y2/a.c": "elmK élm", "w/a.c": "a b a b a b",
             "w/license.md\n": "use it freely", "w/long.c": "word " * 30_000 + "use it freely"}
    files = [(i, path, text) for i, (path, text) in enumerate(texts.items())]
    table = spark.createDataFrame(files, schemas.FILES)
    known = spark.createDataFrame([(i, *w) for i, w in enumerate(wordings)], schemas.LICENSE_WORDINGS)
    got = result(file_licenses(table, known))
    assert got == plain_licenses(files, wordings)
    by_path = {path: rest for path, *rest in got.values()}
    assert by_path["x/a.c"] == [[], "x"] and by_path["a.c"] == [["Elm"], ""]
    assert by_path["x/y/a.c"] == [["Oak-plus"], None] and by_path["x/y/z/deep/a.c"] == [["Ash", "Elm", "Oak"], "x/y"]
    assert file_licenses(table.where("false"), known).count() == 0
    assert all(r.licenses == [] for r in file_licenses(table, known.where("false")).collect())
