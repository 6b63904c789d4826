from pyspark.sql import functions as F


def test_text_folders_are_read_recursively_on_newlines_only(spark, workdir):
    import os

    from streamtally.sources.files import read_text_folder
    os.makedirs(os.path.join(workdir, "a", "b"))
    # Text files made up for the test: a nested folder, CR LF ends and a lone CR.
    with open(os.path.join(workdir, "a", "one.txt"), "w", newline="") as f:
        f.write("x y\r\nz\rw\n\n")
    with open(os.path.join(workdir, "a", "b", "two.txt"), "w", newline="") as f:
        f.write("last line without newline")
    rows = sorted((r.file.rsplit("/", 1)[-1], r.value) for r in read_text_folder(spark, os.path.join(workdir, "a")).collect())
    assert rows == [("one.txt", ""), ("one.txt", "x y\r"), ("one.txt", "z\rw"), ("two.txt", "last line without newline")]
