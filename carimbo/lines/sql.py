"""DuckDB SQL equivalents of the exact line item queries, used to cross-check results on a snapshot's tables."""

_LINES = "(SELECT DISTINCT * FROM fiscal_lines)"
_MONTH = "CASE WHEN data_emissao = 'data_invalida' THEN data_emissao ELSE left(data_emissao, 7) END"


def _decimal_sql(column: str, scale: int) -> str:
    """Cast to DECIMAL via VARCHAR to round the original decimal value rather than its floating-point approximation."""
    return f"{column}::VARCHAR::DECIMAL(24, {scale})"


def _cents_sql(column: str) -> str:
    return f"({_decimal_sql(column, 2)} * 100)::BIGINT"


LINES_BY_ISSUE_DATE = """
SELECT data_emissao, count(*) AS line_count, count(DISTINCT nullif(chave_acesso, 'N/A')) AS document_count,
       sum(produto_valor_total) AS product_value
FROM fiscal_lines
GROUP BY 1
"""

COMPACT_FISCAL_LINES = f"""
SELECT *
FROM (SELECT data_emissao, count(*) AS lines_before FROM fiscal_lines GROUP BY 1)
JOIN (SELECT data_emissao, count(*) AS lines_after, sum(produto_valor_total) AS product_value
      FROM {_LINES} GROUP BY 1) USING (data_emissao)
"""

ACCESS_KEY_AUDIT = """
WITH keyed AS MATERIALIZED (
    SELECT *, right(chave_acesso, 44) AS k FROM fiscal_lines WHERE regexp_full_match(chave_acesso, '[A-Za-z]*[0-9]{44}')
),
weighed AS (SELECT *, list_sum([k[44 - i]::INT * (2 + (i - 1) % 8) FOR i IN range(1, 44)]) % 11 AS r FROM keyed),
compared AS (
    SELECT chave_acesso,
           unnest(['check_digit', 'state', 'issuer', 'model', 'series', 'number']) AS failed_check,
           unnest([k[44], k[1:2], k[7:20], k[21:22], k[23:25], k[26:34]]) AS in_key,
           unnest([(CASE WHEN r < 2 THEN 0 ELSE 11 - r END)::VARCHAR,
                   ide_cuf, emisor_cnpj, ide_mod, ide_serie, numero_factura]) AS expected
    FROM weighed
)
SELECT chave_acesso, failed_check, count(*) AS line_count
FROM compared
WHERE ltrim(in_key, '0') IS DISTINCT FROM ltrim(expected, '0')
GROUP BY 1, 2
UNION ALL
SELECT chave_acesso, 'format', count(*)
FROM fiscal_lines
WHERE NOT regexp_full_match(chave_acesso, '[A-Za-z]*[0-9]{44}')
GROUP BY 1
"""

_MEASURES = " UNION ALL ".join(
    f"""SELECT chave_acesso, '{measure}' AS measure, max({_cents_sql(total_col)}) AS declared_cents,
               sum({_cents_sql(item_col)})::BIGINT AS items_cents
        FROM invoices GROUP BY 1"""
    for measure, total_col, item_col in (
        ("products", "total_valor_produtos", "produto_valor_total"),
        ("discount", "total_desconto", "produto_desconto"),
        *(
            (tax, f"total_v{tax}", f"produto_{tax}_v{tax}")
            for tax in ("icms", "ipi", "pis", "cofins")
        ),
    )
)

TOTALS_RECONCILIATION = f"""
WITH invoices AS (SELECT * FROM {_LINES} WHERE ide_mod IN ('55', '65') AND chave_acesso <> 'N/A')
SELECT *, declared_cents - items_cents AS gap_cents FROM ({_MEASURES}) WHERE abs(gap_cents) > 1
"""

_TAXES = " UNION ALL ".join(
    f"""SELECT chave_acesso, produto_nro_item, emisor_cnpj, '{tax}' AS tax,
               {_cents_sql(f"produto_{tax}_vbc")} AS base_cents, {_cents_sql(f"produto_{tax}_v{tax}")} AS declared_cents,
               round(base_cents * {_decimal_sql(f"produto_{tax}_p{tax}", 4)} * 0.01)::BIGINT AS expected_cents
        FROM items""" for tax in ("icms", "pis", "cofins", "ipi")
)

TAX_AMOUNT_AUDIT = f"""
WITH items AS {_LINES}
SELECT * FROM ({_TAXES}) WHERE base_cents > 0 AND abs(declared_cents - expected_cents) > 1
"""

CFOP_DIRECTION_AUDIT = f"""
WITH checked AS (
    SELECT *, left(produto_cfop, 1) <> CASE
               WHEN cliente_uf = 'EX' THEN if(ide_tpnf = '1', '7', '3')
               WHEN cliente_uf = emisor_uf THEN if(ide_tpnf = '1', '5', '1')
               ELSE if(ide_tpnf = '1', '6', '2') END AS wrong
    FROM {_LINES}
    WHERE ide_tpnf IN ('0', '1') AND regexp_full_match(produto_cfop, '[0-9]{{4}}')
      AND regexp_full_match(emisor_uf, '[A-Z]{{2}}') AND regexp_full_match(cliente_uf, '[A-Z]{{2}}')
)
SELECT coalesce(emisor_cnpj, 'N/A') AS emisor_cnpj, produto_cfop, count(*) AS checked_lines,
       count(*) FILTER (wrong) AS wrong_lines, sum(produto_valor_total) FILTER (wrong) AS wrong_value
FROM checked
GROUP BY 1, 2
HAVING wrong_lines > 0
"""

NUMBERING_GAPS = """
WITH used AS (
    SELECT DISTINCT emisor_cnpj, ide_mod, ide_serie, try_cast(numero_factura AS BIGINT) AS n
    FROM fiscal_lines
    WHERE 'N/A' NOT IN (emisor_cnpj, ide_mod, ide_serie) AND regexp_full_match(numero_factura, '[0-9]{1,9}')
),
steps AS (SELECT *, lead(n) OVER (PARTITION BY emisor_cnpj, ide_mod, ide_serie ORDER BY n) AS next_n FROM used)
SELECT emisor_cnpj, ide_mod, ide_serie, n + 1 AS gap_start, next_n - 1 AS gap_end,
       next_n - n - 1 AS missing_count
FROM steps
WHERE next_n > n + 1
"""

REUSED_NUMBERS = """
SELECT emisor_cnpj, ide_mod, ide_serie, try_cast(numero_factura AS BIGINT) AS number,
       count(DISTINCT chave_acesso) AS document_count, min(chave_acesso) AS first_key, max(chave_acesso) AS last_key
FROM fiscal_lines
WHERE 'N/A' NOT IN (chave_acesso, emisor_cnpj, ide_mod, ide_serie) AND regexp_full_match(numero_factura, '[0-9]{1,9}')
GROUP BY 1, 2, 3, 4
HAVING document_count > 1
"""

UNIT_PRICE_OUTLIERS = f"""
WITH priced AS (
    SELECT chave_acesso, produto_nro_item, produto_ncm, produto_unidad, produto_valor_unitario,
           quantile_disc(produto_valor_unitario, 0.5) OVER class AS median_price,
           count(*) OVER class AS group_lines
    FROM {_LINES}
    WHERE regexp_full_match(produto_ncm, '[0-9]{{8}}') AND produto_ncm <> '00000000' AND produto_unidad IS NOT NULL
      AND produto_valor_unitario > 0 AND isfinite(produto_valor_unitario)
    WINDOW class AS (PARTITION BY produto_ncm, produto_unidad)
)
SELECT *, CASE WHEN produto_valor_unitario > 8 * median_price THEN 'high'
               WHEN 8 * produto_valor_unitario < median_price THEN 'low' END AS side
FROM priced
WHERE group_lines >= 10 AND side IS NOT NULL
"""

AUDIT_SAMPLE = f"""
WITH strata AS (
    SELECT DISTINCT coalesce(emisor_cnpj, 'N/A') AS emisor_cnpj, {_MONTH} AS issue_month, chave_acesso
    FROM fiscal_lines WHERE chave_acesso <> 'N/A'
)
SELECT emisor_cnpj, issue_month,
       (row_number() OVER (stratum ORDER BY md5('audit:' || chave_acesso), chave_acesso))::INT AS draw_no,
       chave_acesso, count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 5) AS weight
FROM strata
WINDOW stratum AS (PARTITION BY emisor_cnpj, issue_month)
QUALIFY draw_no <= 5
"""

COLUMN_COMPLETENESS = """
WITH cells AS (
    SELECT coalesce(item.ide_mod, 'N/A') AS model, cell.key AS column_name,
           CASE WHEN cell.type = 'NULL' THEN NULL
                WHEN cell.type <> 'VARCHAR' THEN try_cast(cell.value ->> '$' AS DOUBLE) = 0
                WHEN cell.key IN ('produto_frete', 'produto_vseg') THEN (cell.value ->> '$') IN ('0', '0.0')
                WHEN cell.key = 'data_emissao' THEN (cell.value ->> '$') = 'data_invalida'
                ELSE (cell.value ->> '$') = 'N/A' END AS is_default
    FROM fiscal_lines AS item, json_each(to_json(item)) AS cell
)
SELECT model, column_name, count(*) FILTER (is_default IS NULL) AS null_count,
       count(*) FILTER (is_default) AS default_count, count(*) FILTER (NOT is_default) AS value_count
FROM cells
GROUP BY 1, 2
"""

MONTHLY_TAX_ROLLUP = f"""
WITH sales AS (
    SELECT *, {_MONTH} AS m, coalesce(emisor_uf, 'N/A') AS uf, coalesce(emisor_cnpj, 'N/A') AS cnpj
    FROM {_LINES} WHERE ide_tpnf = '1'
)
SELECT (3 - grouping(m) - grouping(uf) - grouping(cnpj))::INT AS detail_level,
       coalesce(m, 'ALL') AS issue_month, coalesce(uf, 'ALL') AS emisor_uf, coalesce(cnpj, 'ALL') AS emisor_cnpj,
       count(DISTINCT nullif(chave_acesso, 'N/A')) AS document_count, count(*) AS line_count,
       sum(produto_valor_total) AS product_value, sum(produto_desconto) AS discount,
       sum(produto_icms_vicms) AS icms, sum(produto_pis_vpis) AS pis, sum(produto_cofins_vcofins) AS cofins,
       sum(produto_ipi_vipi) AS ipi
FROM sales
GROUP BY ROLLUP (m, uf, cnpj)
HAVING count(*) > 0
"""

ICMS_LEDGER = f"""
SELECT coalesce(emisor_cnpj, 'N/A') AS emisor_cnpj, {_MONTH} AS issue_month,
       coalesce(produto_cfop, 'N/A') AS produto_cfop, coalesce(produto_icms_cst, 'N/A') AS produto_icms_cst,
       count(*) AS line_count, sum(produto_valor_total) AS product_value, sum(produto_icms_vbc) AS icms_base,
       sum(produto_icms_vicms) AS icms, sum(produto_icms_vicmsst) AS icms_st,
       sum(produto_icms_vicmsstret) AS icms_retained, sum(produto_icms_vicmsdeson) AS icms_relieved,
       CASE WHEN icms_base > 0 THEN 100 * icms / icms_base END AS effective_rate
FROM {_LINES}
WHERE ide_mod IN ('55', '65')
GROUP BY 1, 2, 3, 4
"""

INTERSTATE_FLOWS = f"""
WITH shipped AS (
    SELECT *, row_number() OVER (PARTITION BY emisor_uf, cliente_uf, chave_acesso ORDER BY total_vnf DESC) AS n
    FROM {_LINES}
    WHERE ide_tpnf = '1' AND chave_acesso <> 'N/A' AND emisor_uf <> cliente_uf
      AND regexp_full_match(emisor_uf, '[A-Z]{{2}}') AND regexp_full_match(cliente_uf, '[A-Z]{{2}}')
)
SELECT emisor_uf, cliente_uf, count(DISTINCT chave_acesso) AS document_count,
       sum(total_vnf) FILTER (n = 1) AS invoice_value, sum(produto_difal_vicmsufdest) AS difal_destination,
       sum(produto_difal_vicmsufremet) AS difal_origin, sum(produto_difal_vfcpufdest) AS poverty_fund
FROM shipped
GROUP BY 1, 2
"""

TOP_TAXED_PRODUCTS = f"""
WITH products AS (
    SELECT emisor_cnpj, produto_sku,
           sum({_cents_sql("produto_icms_vicms")} + {_cents_sql("produto_pis_vpis")}
               + {_cents_sql("produto_cofins_vcofins")} + {_cents_sql("produto_ipi_vipi")})::BIGINT AS tax_cents,
           sum({_cents_sql("produto_valor_total")})::BIGINT AS value_cents, count(*) AS line_count
    FROM {_LINES}
    WHERE ide_tpnf = '1' AND 'N/A' NOT IN (emisor_cnpj, produto_sku)
    GROUP BY 1, 2
)
SELECT emisor_cnpj,
       (row_number() OVER (PARTITION BY emisor_cnpj ORDER BY tax_cents DESC, produto_sku))::INT AS rank_no,
       produto_sku, tax_cents, value_cents, line_count
FROM products
QUALIFY rank_no <= 10
"""

RETURNS_MATCHING = f"""
WITH items AS (SELECT *, {_decimal_sql("produto_cantidad", 4)} AS quantity FROM {_LINES} WHERE produto_sku <> 'N/A'),
came_back AS (
    SELECT ide_nfref AS original_key, produto_sku, count(DISTINCT chave_acesso) AS return_documents,
           sum(quantity) AS returned
    FROM items WHERE ide_tpnf = '0' AND regexp_full_match(ide_nfref, '[0-9]{{44}}') GROUP BY 1, 2
),
went_out AS (SELECT chave_acesso, produto_sku AS sku, sum(quantity) AS sold
             FROM items WHERE ide_tpnf = '1' GROUP BY 1, 2)
SELECT original_key, produto_sku, return_documents, returned::DOUBLE AS returned_quantity,
       sold::DOUBLE AS sold_quantity,
       CASE WHEN 'NFe' || original_key NOT IN (SELECT chave_acesso FROM fiscal_lines) THEN 'original_missing'
            WHEN sold IS NULL THEN 'not_sold' WHEN returned > sold THEN 'excess' ELSE 'matched' END AS status
FROM came_back LEFT JOIN went_out ON chave_acesso = 'NFe' || original_key AND sku = produto_sku
"""

REFERENCE_CHAINS = """
WITH RECURSIVE invoices AS (
    SELECT substr(chave_acesso, 4) AS access_key,
           min(ide_nfref) FILTER (regexp_full_match(ide_nfref, '[0-9]{44}')) AS parent_key
    FROM fiscal_lines WHERE regexp_full_match(chave_acesso, 'NFe[0-9]{44}') GROUP BY 1
),
walks AS (
    SELECT access_key, parent_key AS reached, [access_key] AS visited FROM invoices WHERE parent_key IS NOT NULL
    UNION ALL
    SELECT walks.access_key, step.parent_key, list_append(visited, reached)
    FROM walks JOIN invoices AS step ON step.access_key = reached
    WHERE step.parent_key IS NOT NULL AND NOT list_contains(visited, reached)
),
ends AS (
    SELECT walks.access_key, reached AS root_key, len(visited)::INT AS depth,
           if(stop.access_key IS NULL, 'dangling', 'root') AS ending
    FROM walks LEFT JOIN invoices AS stop ON stop.access_key = reached
    WHERE stop.parent_key IS NULL
)
SELECT access_key, parent_key, coalesce(ending, 'cycle') AS ending, root_key, depth
FROM invoices LEFT JOIN ends USING (access_key)
WHERE parent_key IS NOT NULL
"""
