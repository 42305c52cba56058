"""WARC derivatives: links, digests and a round trip through files."""

import glob
import gzip

from waypoint.llm.warc import derive_records, digest, plain_text, read_responses, write_warc

PAGE = ('<html lang="fr"><head><title>A &amp; b</title><style>p{}</style></head><body><script>x="</p>"</script>'
        '<p>Un <b>café</b></p><!-- no --><a href="/x">two</a><br>3 &lt; 4</body></html>')


def _records(data):
    """Parse WARC records by their Content-Length."""
    out = []
    while data:
        head, rest = data.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        n = int(fields["Content-Length"])
        out.append((fields, rest[:n]))
        assert rest[n:n + 4] == b"\r\n\r\n"
        data = rest[n + 4:]
    return out


def test_plain_text():
    assert plain_text(PAGE) == "Un café\ntwo\n3 < 4"
    assert plain_text("") == "" and plain_text("<p>cut <scr") == "cut <scr"


def test_derivatives_refer_to_their_response(spark, scratch_dir):
    # Made-up responses: a page, one without an address, header and body, and an empty page.
    header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    ids = {i: f"<urn:uuid:{i}>" for i in (1, 2, 3)}
    responses = spark.createDataFrame(
        [(ids[1], "http://a.example/", "2024-01-01T00:00:00Z", header, PAGE),
         (ids[2], None, "2024-01-01T00:00:00Z", None, None),
         (ids[3], "http://b.example/", "2024-01-01T00:00:00Z", header, "")],
        "record_id string, target_uri string, date string, http_header string, body string")
    rows = derive_records(responses).collect()
    assert len(rows) == 6 and len({r.record_id for r in rows}) == 6
    text = next(r for r in rows if r.refers_to == ids[1] and r.type == "conversion")
    about = next(r for r in rows if r.refers_to == ids[1] and r.type == "metadata")
    assert text.block == plain_text(PAGE) and text.length == len(text.block.encode())
    assert text.source_payload_digest == digest(PAGE.encode()) and text.block_digest == digest(text.block.encode())
    for part in ("title: A & b", "language: fr", "outlinks: 1", "http-Content-Type: text/html; charset=utf-8"):
        assert part in about.block
    write_warc(derive_records(responses), scratch_dir + "/out")
    files = [gzip.open(f).read() for f in glob.glob(scratch_dir + "/out/*.gz")]
    found = {f["WARC-Record-ID"]: (f, block) for data in files for f, block in _records(data)}
    assert {k: v[1].decode() for k, v in found.items()} == {r.record_id: r.block for r in rows}
    assert all(f["WARC-Block-Digest"] == digest(block) for f, block in found.values())
    assert found[text.record_id][0]["WARC-Refers-To"] == ids[1]


def test_reads_responses_of_a_warc_file(spark, scratch_dir):
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n{PAGE}"
    # A hand-made file with a request and a response.
    records = [("request", "GET / HTTP/1.1"), ("response", http)]
    data = "".join(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{kind}>\r\nWARC-Date: 2020\r\n"
                   f"WARC-Target-URI: http://a.example/\r\nContent-Length: {len(body.encode())}\r\n\r\n{body}\r\n\r\n"
                   for kind, body in records)
    with gzip.open(scratch_dir + "/a.warc.gz", "wb") as file:
        file.write(data.encode())
    (row,) = read_responses(spark, scratch_dir + "/a.warc.gz").collect()
    assert (row.record_id, row.target_uri, row.date) == ("<urn:uuid:response>", "http://a.example/", "2020")
    assert row.body == PAGE and row.http_header.endswith("text/html")


def test_source_headers_and_digests_survive_files(spark, scratch_dir):
    # Hand-made responses whose pages end in line ends; the archive's digests are made up, so none can be recomputed.
    pages = {"a": PAGE + "\r\n", "b": "<p>é</p>\r\n\r\n", "c": ""}
    data = ""
    for name, page in pages.items():
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Odd: 1\r\n\r\n{page}"
        data += (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{name}>\r\nWARC-Date: 2020\r\n"
                 f"WARC-Payload-Digest: sha1:{name}\r\nContent-Length: {len(block.encode())}\r\n\r\n{block}\r\n\r\n")
    with gzip.open(scratch_dir + "/a.warc.gz", "wb") as file:
        file.write(data.encode())
    responses = read_responses(spark, scratch_dir + "/a.warc.gz")
    assert {r.record_id[10:-1]: r.body for r in responses.collect()} == pages
    write_warc(derive_records(responses), scratch_dir + "/out")
    found = [f for name in glob.glob(scratch_dir + "/out/*.gz") for f, _ in _records(gzip.open(name).read())]
    assert sorted((f["WARC-Refers-To"][10:-1], f["WARC-Type"]) for f in found) == [
        (name, kind) for name in "abc" for kind in ("conversion", "metadata")]
    for f in found:
        assert f["WARC-Source-Payload-Digest"] == "sha1:" + f["WARC-Refers-To"][10:-1]
        assert (f["WARC-Source-Status"], f["WARC-Source-Content-Type"], f["WARC-Source-X-Odd"]) == (
            "HTTP/1.1 200 OK", "text/html", "1")
    assert derive_records(responses.limit(0)).count() == 0
    computed = derive_records(responses.drop("payload_digest").withColumn("type", responses["date"]))
    assert {r.refers_to[10:-1]: r.source_payload_digest for r in computed.collect()} == {
        name: digest(page.encode()) for name, page in pages.items()}
