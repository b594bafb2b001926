import gzip
import random
import shutil

import pytest

from orthant.llm.fixity import MerkleTree, build_tree, leaf_ranges, find_corrupt_ranges
from orthant.llm.warc import catalogue_warc, write_warc
from tests.llm.support import random_text, table, with_conflicting_columns
from tests.support import to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def pages():
    # Synthetic pages, including one whose content mimics WARC record delimiters.
    rng = random.Random(0)
    rows = [
        (n, f"https://example.org/{n}", f"<p>{random_text(rng, 100)}</p>")
        for n in range(60)
    ]
    rows += [
        (60, None, None),
        (61, "https://example.org/é\r\nX: y", "\r\n\r\nWARC/1.1\r\n"),
    ]
    return [*rows, (None, "", random_text(rng, 300_000)), rows[0]]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory, pages):
    archive_dir = tmp_path_factory.mktemp("warc") / "the archive"
    df = with_conflicting_columns(table(spark, pages, PAGES_SCHEMA), "text file offset")
    return archive_dir, write_warc(df, str(archive_dir), file_bytes=3000)


@pytest.fixture(scope="module")
def sealed(spark, archive):
    archive_dir, catalogue = archive
    null_file_entry = spark.sql("SELECT 0L AS offset, 1L AS length")
    dirty_catalogue = catalogue.union(catalogue).unionByName(
        null_file_entry, allowMissingColumns=True
    )
    ranges = leaf_ranges(
        with_conflicting_columns(dirty_catalogue, "node status digest")
    )
    build_tree(ranges, str(archive_dir), str(archive_dir.with_name("tree")), fan_out=5)
    return ranges, MerkleTree.load(spark, str(archive_dir.with_name("tree")))


def test_writes_each_page_as_warc_record_at_catalogue_offset(archive, pages):
    archive_dir, catalogue = archive
    actual = []
    for entry in catalogue.collect():
        member = (archive_dir / entry.file).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        header, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
        version, *fields = header.decode("ascii").split("\r\n")
        assert (version, len(fields), block[-4:]) == ("WARC/1.1", 7, b"\r\n\r\n")
        assert f"Content-Length: {len(block) - 4}" in fields
        actual.append((entry.page_id, entry.url, block[:-4].decode()))
    assert to_multiset(actual) == to_multiset(
        (page_id, url, html or "") for page_id, url, html in pages
    )


def test_scanned_catalogue_matches_written_catalogue(spark, archive):
    archive_dir, catalogue = archive
    columns = ["file", "offset", "length", "record_id"]
    assert to_multiset(
        catalogue_warc(spark, str(archive_dir)).select(columns)
    ) == to_multiset(catalogue.select(columns))


def test_identical_replica_has_same_merkle_root(archive, sealed, tmp_path):
    ranges, trusted_tree = sealed
    replica = shutil.copytree(archive[0], tmp_path / "replica")
    replica_tree = build_tree(ranges, str(replica), str(tmp_path / "tree"), fan_out=5)
    assert replica_tree.root == trusted_tree.root
    assert find_corrupt_ranges(ranges, trusted_tree, replica_tree).collect() == []


def test_locates_each_corruption_type(archive, sealed, tmp_path):
    ranges, trusted_tree = sealed
    records_by_file = {}
    for entry in sorted(archive[1].select("file", "offset", "length").collect()):
        records_by_file.setdefault(entry.file, []).append(entry)
    flipped, truncated, extended, missing, *_ = (
        records for records in records_by_file.values() if len(records) > 2
    )
    replica = tmp_path / "replica"
    shutil.copytree(archive[0], replica, ignore=shutil.ignore_patterns(missing[0].file))

    def corrupt_file(record, transform):
        (replica / record.file).write_bytes(
            transform((replica / record.file).read_bytes())
        )

    # Deliberately corrupt the replica.
    offset = flipped[1].offset + 50
    corrupt_file(
        flipped[1],
        lambda data: data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :],
    )
    corrupt_file(truncated[-2], lambda data: data[: truncated[-2].offset + 10])
    corrupt_file(extended[-1], lambda data: data + b"\0")
    replica_tree = build_tree(ranges, str(replica), str(tmp_path / "tree"), fan_out=5)
    assert to_multiset(
        find_corrupt_ranges(ranges, trusted_tree, replica_tree).select(
            "file", "offset", "status"
        )
    ) == to_multiset(
        [
            (*flipped[1][:2], "corrupt"),
            (*truncated[-2][:2], "truncated"),
            (extended[-1].file, extended[-1].offset + extended[-1].length, "surplus"),
            *((*record[:2], "missing") for record in [truncated[-1], *missing]),
        ]
    )


def test_empty_archive_has_no_corrupt_ranges(spark, tmp_path):
    ranges = leaf_ranges(
        write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path / "archive"))
    )
    tree = build_tree(ranges, str(tmp_path / "archive"), str(tmp_path / "tree"))
    assert tree.root is None
    assert find_corrupt_ranges(ranges, tree, tree).collect() == []
