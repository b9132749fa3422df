"""Small inputs built by the tests.  Every value below is made up for the tests."""

from trafficlake import schemas

# Six requests of proxy 1; sizes double from line to line, so any sum shows
# which lines went into it (total 6300).
GOLDEN_LOG = [
    "1704067200.000 10 10.0.0.1 TCP_TUNNEL/200 100 CONNECT www.example.com:443 alice HIER_DIRECT/- -",
    "1704067260.500 10 10.0.0.1 TCP_TUNNEL/200 200 CONNECT api.example.com:443 alice HIER_DIRECT/- -",
    "1704067260.500 10 10.0.0.2 TCP_TUNNEL/200 400 CONNECT api.example.com:443 bob HIER_DIRECT/- -",
    "1704070800.000 10 10.0.0.1 TCP_TUNNEL/200 800 CONNECT www.example.com:443 alice HIER_DIRECT/- -",
    "1704153600.000 10 10.0.0.2 TCP_MISS/200 1600 GET http://www.example.org/it's bob HIER_DIRECT/- text/html",
    "1704153700.250 10 10.0.0.3 TCP_DENIED/403 3200 CONNECT 192.0.2.7:443 - HIER_NONE/- -",
]


def lines_df(spark, values, proxy=1, file_name=None, first_line=1):
    file_name = file_name or f"/var/log/proxy{proxy}/access.log"
    rows = [(proxy, file_name, first_line + i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.LINES)

