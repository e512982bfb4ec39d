"""Filing feed reader, landing writes, appends and the gate summary."""

from __future__ import annotations

import os
import tempfile
from tidemark.sources.landing import read_filings

# A two-entry Atom feed made up for the test.
FEED = """<?xml version="1.0" encoding="ISO-8859-1" ?>
<feed xmlns="http://www.w3.org/2005/Atom">
<title>Latest Filings</title>
<entry>
<title>8-K - SARMIN GROUP (0001000042) (Filer)</title>
<link rel="alternate" type="text/html" href="https://filings.example/cgi-bin/browse?action=getcompany&amp;CIK=1000042&amp;type=8-K"/>
<updated>2023-08-07T12:28:00-04:00</updated>
<category scheme="https://filings.example/" label="form type" term="8-K"/>
<id>urn:tag:filings.example:accession-number=0001000042-23-215169</id>
</entry>
<entry>
<title>8-K/A - HALTUMDRA ENERGY (0000900000) (Filer)</title>
<link rel="alternate" type="text/html" href="https://filings.example/cgi-bin/current?type=8-K"/>
<updated>2023-08-10T06:56:00-04:00</updated>
<category scheme="https://filings.example/" label="form type" term="8-K/A"/>
<id>urn:tag:filings.example:accession-number=0000900000-23-782357</id>
</entry>
</feed>
"""


def test_read_filings(spark):
    folder = tempfile.mkdtemp(prefix="feed-")
    with open(os.path.join(folder, "feed.xml"), "w", encoding="latin-1") as fh:
        fh.write(FEED)
    rows = sorted(read_filings(spark, folder).collect(), key=lambda r: r.entry_id)
    assert [r.category for r in rows] == ["8-K/A", "8-K"]
    assert "CIK=1000042" in rows[1].link
    assert rows[0].title.startswith("8-K/A - HALTUMDRA ENERGY")
