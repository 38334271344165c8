"""Spark jobs for end-of-day equity market data.

The package cleans daily exchange price files into a keyed table of daily
bars, sets bad rows aside, turns corporate-action announcements into audited
adjustment factors, back-adjusts prices and computes rolling multi-week highs
and lows and screens over any universe of symbols.

Layout:

* ``functions``  column expressions (text, numbers, dates, announcement text)
* ``sources``    readers and writers: price rows, price files, archives,
                 announcements, typed tables
* ``operators``  DataFrame -> DataFrame steps (cleaning, merging, actions,
                 indicators)
* ``plans``      whole jobs that chain the operators and persist their tables
* ``streaming``  the file-stream variant of the bar ingest
"""

__version__ = "0.1.0"
