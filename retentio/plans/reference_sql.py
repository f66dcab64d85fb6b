"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can
state, over the input tables registered as views under their names.

The statements restate the cleaning, typing and scoring rules independently
of the Spark code, so the tests can compare every job with its statement on
real tables.  Jobs downstream of the fuzzy scorer have no statement here;
their tests compare with a brute-force Python version instead.
"""

from __future__ import annotations

from retentio.functions.text import NULL_TOKENS, whitespace_chars

# Unicode whitespace as a DuckDB string expression.
_WS = "||".join(f"chr({ord(c)})" for c in whitespace_chars())
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _clean(col: str) -> str:
    """Null rule, then trim."""
    return (
        f"CASE WHEN {col} IS NULL OR trim({col}, {_WS}) = '' OR {col} IN ({_TOKENS}) "
        f"THEN NULL ELSE trim({col}, {_WS}) END"
    )


def _is_missing(col: str) -> str:
    return f"({col} IS NULL OR trim({col}, {_WS}) = '' OR {col} IN ({_TOKENS}))"


def _timestamp(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '0000[-/].*|.*/0000') THEN NULL "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({col}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN try_strptime({col}, '%m/%d/%Y') END"
    )


_NUMBER = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _double(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{_NUMBER}') THEN TRY_CAST({col} AS DOUBLE) END"


def _cents(col: str) -> str:
    exact = f"TRY_CAST({col} AS DECIMAL(38,2))"
    return (
        f"CAST(CASE WHEN regexp_full_match({col}, '{_NUMBER}') AND abs({exact}) < 10000000000000000 "
        f"THEN {exact} END AS DECIMAL(18,2))"
    )


def _id(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+([.]0*)?') "
        f"THEN TRY_CAST(regexp_extract({col}, '^[+-]?[0-9]+') AS BIGINT) END"
    )


_TX_COLS = ["id_pessoa", "data", "produto", "valor_transacao", "num_loja"]
_CU_COLS = ["id_pessoa", "cidade", "nivel_cliente", "data_alteracao_nivel", "observacao"]


def _validated(table: str, cols: list[str], snapshot: str = "newest") -> str:
    """CTE body: the snapshot's rows with every text cell cleaned and empty
    rows dropped (text only, no typing)."""
    if snapshot == "newest":
        where = f"ingest_date = (SELECT max(ingest_date) FROM {table})"
    elif snapshot == "previous":
        where = (
            f"ingest_date = (SELECT max(ingest_date) FROM {table} "
            f"WHERE ingest_date < (SELECT max(ingest_date) FROM {table}))"
        )
    else:
        where = f"ingest_date = DATE '{snapshot}'"
    cleaned = ", ".join(f"{_clean(c)} AS {c.upper()}" for c in cols)
    all_null = " AND ".join(f"{c.upper()} IS NULL" for c in cols)
    return (
        f"SELECT * FROM (SELECT {cleaned}, ingest_date AS INGEST_DATE FROM {table} WHERE {where}) "
        f"WHERE NOT ({all_null})"
    )


def _silver_tx_cte(snapshot: str = "newest") -> str:
    return (
        f"vt AS ({_validated('transaction_extract', _TX_COLS, snapshot)}), "
        f"st AS (SELECT {_id('ID_PESSOA')} AS ID_PESSOA, CAST({_timestamp('DATA')} AS DATE) AS DATA, "
        f"{_cents('VALOR_TRANSACAO')} AS VALOR_TRANSACAO, NUM_LOJA, INGEST_DATE FROM vt)"
    )


def _silver_customer_ids_cte(snapshot: str = "newest") -> str:
    return (
        f"vc AS ({_validated('customer_extract', _CU_COLS, snapshot)}), "
        f"sc AS (SELECT {_id('ID_PESSOA')} AS ID_PESSOA, "
        f"CASE WHEN abs(round(({_double('NIVEL_CLIENTE')}), 0)) < 1000000 "
        f"THEN CAST(round(({_double('NIVEL_CLIENTE')}), 0) AS DECIMAL(6,0)) END AS NIVEL_CLIENTE FROM vc)"
    )


_TOTALS_CTE = (
    "tot AS (SELECT ID_PESSOA, max(DATA) AS last_date_all, count(*) AS freq_all, "
    "CAST(sum(VALOR_TRANSACAO) AS DECIMAL(18,2)) AS val_all FROM st WHERE VALOR_TRANSACAO > 0 GROUP BY ID_PESSOA)"
)


def _segments_select(ref: str, r: tuple, f: tuple, v: tuple) -> str:
    rec = f"CAST(DATE '{ref}' - last_date_all AS INTEGER)"
    freq = "CAST(coalesce(freq_all, 0) AS BIGINT)"
    val = "CAST(coalesce(val_all, 0) AS DECIMAL(18,2))"
    rs = f"CASE WHEN {rec} <= {r[0]} THEN 5 WHEN {rec} <= {r[1]} THEN 4 WHEN {rec} <= {r[2]} THEN 3 WHEN {rec} <= {r[3]} THEN 2 ELSE 1 END"
    fs = f"CASE WHEN {freq} >= {f[0]} THEN 5 WHEN {freq} >= {f[1]} THEN 4 WHEN {freq} >= {f[2]} THEN 3 WHEN {freq} >= {f[3]} THEN 2 ELSE 1 END"
    vs = f"CASE WHEN {val} >= {v[0]} THEN 5 WHEN {val} >= {v[1]} THEN 4 WHEN {val} >= {v[2]} THEN 3 WHEN {val} >= {v[3]} THEN 2 ELSE 1 END"
    total = f"({rs}) + ({fs}) + ({vs})"
    seg = (
        f"CASE WHEN {total} BETWEEN 13 AND 15 THEN 'Clientes VIP' WHEN {total} BETWEEN 10 AND 12 THEN 'Engajados' "
        f"WHEN {total} BETWEEN 7 AND 9 THEN 'Em risco' WHEN {total} BETWEEN 4 AND 6 THEN 'Adormecidos' ELSE 'Inativos' END"
    )
    return (
        f"{rec} AS recencia_dias_total, {freq} AS frequencia_total, {val} AS valor_total_geral, "
        f"CAST({rs} AS INTEGER) AS r_score_total, CAST({fs} AS INTEGER) AS f_score_total, "
        f"CAST({vs} AS INTEGER) AS v_score_total, CAST({total} AS INTEGER) AS rfv_score_total, {seg} AS cluster_rfv_total"
    )


_DEFAULT_BANDS = ((30, 60, 120, 240), (10, 6, 3, 1), (1000, 500, 200, 50))


def _segments_sql(ref: str = "2024-02-01", bands=_DEFAULT_BANDS, snapshot: str = "newest") -> str:
    return (
        f"WITH {_silver_tx_cte(snapshot)}, {_silver_customer_ids_cte(snapshot)}, {_TOTALS_CTE} "
        f"SELECT sc.ID_PESSOA, {_segments_select(ref, *bands)} "
        f"FROM sc LEFT JOIN tot ON sc.ID_PESSOA = tot.ID_PESSOA"
    )


# --- raw cleaning -----------------------------------------------------------

TRIMMED_CUSTOMER_EXTRACT_SQL = (
    "SELECT " + ", ".join(f"trim({c}, {_WS}) AS {c}" for c in _CU_COLS) + ", ingest_date FROM customer_extract"
)

NULLED_CUSTOMER_EXTRACT_SQL = (
    "SELECT " + ", ".join(f"CASE WHEN {_is_missing(c)} THEN NULL ELSE {c} END AS {c}" for c in _CU_COLS)
    + ", ingest_date FROM customer_extract"
)

NON_EMPTY_CUSTOMER_ROWS_SQL = (
    "SELECT * FROM customer_extract WHERE NOT (" + " AND ".join(_is_missing(c) for c in _CU_COLS) + ")"
)

PARSED_TRANSACTION_DATES_SQL = (
    f"SELECT data, {_timestamp(_clean('data'))} AS DATA FROM transaction_extract"
)

PARSED_TRANSACTION_AMOUNTS_SQL = (
    f"SELECT valor_transacao, {_double(_clean('valor_transacao'))} AS VALOR, "
    f"{_cents(_clean('valor_transacao'))} AS VALOR_CENTS FROM transaction_extract"
)

NEWEST_TRANSACTION_SNAPSHOT_SQL = (
    "SELECT * FROM transaction_extract WHERE ingest_date = (SELECT max(ingest_date) FROM transaction_extract)"
)

VALIDATED_TRANSACTIONS_SQL = (
    f"WITH vt AS ({_validated('transaction_extract', _TX_COLS)}) "
    f"SELECT ID_PESSOA, {_timestamp('DATA')} AS DATA, PRODUTO, {_double('VALOR_TRANSACAO')} AS VALOR_TRANSACAO, "
    f"NUM_LOJA, INGEST_DATE FROM vt"
)

VALIDATED_CUSTOMERS_SQL = (
    f"WITH vc AS ({_validated('customer_extract', _CU_COLS)}) "
    f"SELECT ID_PESSOA, CIDADE, {_double('NIVEL_CLIENTE')} AS NIVEL_CLIENTE, "
    f"{_timestamp('DATA_ALTERACAO_NIVEL')} AS DATA_ALTERACAO_NIVEL, OBSERVACAO, INGEST_DATE FROM vc"
)

CANONICAL_CITY_LINES_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS position, trim(line, {_WS}) AS label "
    f"FROM city_canon WHERE trim(line, {_WS}) <> ''"
)

# --- landed files -------------------------------------------------------------

FILE_DIGESTS_SQL = "SELECT file_id, sha256(content) AS sha256, CAST(octet_length(content) AS BIGINT) AS n_bytes FROM landing_files"

LANDED_SNAPSHOTS_SQL = (
    "SELECT ingest_date, dataset, file_id, source_file, landed_ts, n_bytes FROM ("
    "SELECT CAST(timezone('UTC', landed_ts) AS DATE) AS ingest_date, dataset, file_id, source_file, landed_ts, "
    "CAST(octet_length(content) AS BIGINT) AS n_bytes, row_number() OVER ("
    "PARTITION BY CAST(timezone('UTC', landed_ts) AS DATE), dataset ORDER BY landed_ts DESC, file_id DESC) AS rn "
    "FROM landing_files) WHERE rn = 1"
)

# --- silver, RFV and checks ----------------------------------------------------

CUSTOMER_TOTALS_SQL = (
    f"WITH {_silver_tx_cte()}, {_TOTALS_CTE} SELECT ID_PESSOA, last_date_all, freq_all, val_all FROM tot"
)

OVERALL_CUSTOMER_SEGMENTS_SQL = _segments_sql()

CUSTOM_BAND_SEGMENTS_SQL = _segments_sql(
    "2024-01-15", ((15, 45, 90, 180), (20, 12, 6, 2), (10000, 5000, 2000, 500))
)

TRANSACTION_RANGE_CHECKS_SQL = (
    f"WITH {_silver_tx_cte()} "
    "SELECT 'DATA' AS \"column\", count(*) AS n_rows, count(*) FILTER (WHERE DATA IS NULL) AS n_null, "
    "count(*) FILTER (WHERE DATA < DATE '2000-01-01') AS n_below, count(*) FILTER (WHERE DATA > DATE '2024-02-01') AS n_above FROM st "
    "UNION ALL SELECT 'VALOR_TRANSACAO', count(*), count(*) FILTER (WHERE VALOR_TRANSACAO IS NULL), "
    "count(*) FILTER (WHERE VALOR_TRANSACAO < 0.01), count(*) FILTER (WHERE VALOR_TRANSACAO > 1000000.00) FROM st"
)

ORPHAN_TRANSACTION_COUNT_SQL = (
    f"WITH {_silver_tx_cte()}, {_silver_customer_ids_cte()} "
    "SELECT count(*) AS transacoes_orfas FROM st WHERE NOT EXISTS ("
    "SELECT 1 FROM sc WHERE sc.ID_PESSOA = st.ID_PESSOA)"
)

CUSTOMER_KEY_VIOLATIONS_SQL = (
    f"WITH {_silver_customer_ids_cte()} "
    "SELECT ID_PESSOA, count(*) AS n FROM sc GROUP BY ID_PESSOA HAVING ID_PESSOA IS NULL OR count(*) > 1"
)

REACTIVATION_TOP_100_SQL = (
    f"WITH seg AS ({OVERALL_CUSTOMER_SEGMENTS_SQL}), d AS (SELECT DISTINCT ID_PESSOA, cluster_rfv_total, "
    "valor_total_geral, recencia_dias_total, frequencia_total, rfv_score_total FROM seg "
    "WHERE ID_PESSOA IS NOT NULL AND cluster_rfv_total IN ('Em risco', 'Adormecidos')) "
    "SELECT CAST(row_number() OVER (ORDER BY valor_total_geral DESC, recencia_dias_total ASC NULLS LAST, ID_PESSOA) AS INTEGER) AS rank, "
    "ID_PESSOA, cluster_rfv_total, valor_total_geral, recencia_dias_total, frequencia_total, rfv_score_total "
    "FROM d ORDER BY rank LIMIT 100"
)

TIER_SEGMENT_SUMMARY_SQL = (
    f"WITH {_silver_tx_cte()}, {_silver_customer_ids_cte()}, {_TOTALS_CTE}, "
    f"seg AS (SELECT sc.ID_PESSOA, sc.NIVEL_CLIENTE, {_segments_select('2024-02-01', *_DEFAULT_BANDS)} "
    "FROM sc LEFT JOIN tot ON sc.ID_PESSOA = tot.ID_PESSOA AND sc.ID_PESSOA IS NOT NULL) "
    "SELECT NIVEL_CLIENTE, cluster_rfv_total, count(*) AS n_customers, "
    "CAST(sum(valor_total_geral) AS DECIMAL(28,2)) AS valor_total, avg(recencia_dias_total) AS avg_recencia "
    "FROM seg GROUP BY NIVEL_CLIENTE, cluster_rfv_total"
)

SEGMENT_TRANSITIONS_SQL = (
    f"WITH o AS ({_segments_sql(snapshot='previous')}), n AS ({_segments_sql(snapshot='newest')}), "
    "od AS (SELECT ID_PESSOA, any_value(cluster_rfv_total) AS s FROM o WHERE ID_PESSOA IS NOT NULL GROUP BY ID_PESSOA), "
    "nd AS (SELECT ID_PESSOA, any_value(cluster_rfv_total) AS s FROM n WHERE ID_PESSOA IS NOT NULL GROUP BY ID_PESSOA) "
    "SELECT od.s AS old_segment, nd.s AS new_segment, count(*) AS n_customers FROM od JOIN nd USING (ID_PESSOA) "
    "GROUP BY od.s, nd.s"
)

STORE_SEGMENT_MIX_SQL = (
    f"WITH seg AS ({OVERALL_CUSTOMER_SEGMENTS_SQL}), "
    "s AS (SELECT ID_PESSOA, any_value(cluster_rfv_total) AS c FROM seg WHERE ID_PESSOA IS NOT NULL GROUP BY ID_PESSOA), "
    f"p AS (WITH {_silver_tx_cte()} SELECT NUM_LOJA, ID_PESSOA, sum(VALOR_TRANSACAO) AS v FROM st "
    "WHERE VALOR_TRANSACAO > 0 AND ID_PESSOA IS NOT NULL GROUP BY NUM_LOJA, ID_PESSOA) "
    "SELECT NUM_LOJA, c AS cluster_rfv_total, count(*) AS n_customers, CAST(sum(v) AS DECIMAL(28,2)) AS valor_total "
    "FROM p JOIN s USING (ID_PESSOA) GROUP BY NUM_LOJA, c"
)

_PREVIOUS_CUSTOMER_SNAPSHOT = (
    "(SELECT max(ingest_date) FROM customer_extract "
    "WHERE ingest_date < (SELECT max(ingest_date) FROM customer_extract))"
)

REACTIVATION_OUTCOME_SQL = (
    f"WITH o AS ({_segments_sql(snapshot='previous')}), "
    "lapsed AS (SELECT ID_PESSOA, any_value(cluster_rfv_total) AS segment FROM o "
    "WHERE ID_PESSOA IS NOT NULL AND cluster_rfv_total IN ('Em risco', 'Adormecidos') GROUP BY ID_PESSOA), "
    f"back AS (WITH {_silver_tx_cte('newest')} SELECT DISTINCT ID_PESSOA FROM st "
    f"WHERE VALOR_TRANSACAO > 0 AND ID_PESSOA IS NOT NULL AND DATA > {_PREVIOUS_CUSTOMER_SNAPSHOT}) "
    "SELECT segment, count(*) AS n_customers, count(back.ID_PESSOA) AS n_reactivated, "
    "CAST(100.0 * count(back.ID_PESSOA) / count(*) AS DOUBLE) AS reactivated_pct "
    "FROM lapsed LEFT JOIN back USING (ID_PESSOA) GROUP BY segment"
)

SEGMENT_ACTIONS_SQL = (
    f"WITH seg AS ({OVERALL_CUSTOMER_SEGMENTS_SQL}) "
    "SELECT seg.ID_PESSOA, seg.cluster_rfv_total, seg.rfv_score_total, p.action, p.channel "
    "FROM seg LEFT JOIN segment_playbook p ON seg.cluster_rfv_total = p.segment"
)

RFV_SCORE_GRID_SQL = (
    f"WITH seg AS ({OVERALL_CUSTOMER_SEGMENTS_SQL}) "
    "SELECT r_score_total, f_score_total, v_score_total, rfv_score_total, cluster_rfv_total, "
    "count(*) AS n_customers, CAST(sum(valor_total_geral) AS DECIMAL(28,2)) AS valor_total "
    "FROM seg GROUP BY r_score_total, f_score_total, v_score_total, rfv_score_total, cluster_rfv_total"
)
