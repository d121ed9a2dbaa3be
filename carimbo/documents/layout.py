"""Layout of the flattened item table: every column, in order, with its source XML path.

This is the single source of truth for the layout. The parser schema, amount validation and projection are all
derived from it, so adding a column takes one new line here.

Paths are relative to the information node. ``@`` marks an attribute, ``a|b`` means ``a`` with ``b`` as a
fallback, and a step ending in ``*`` matches the first child whose name starts with that prefix.
"""

from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql.types import DoubleType, StringType, StructField, StructType


class ColumnKind(Enum):
    """How a column is parsed from its source element."""

    TEXT = auto()  # 'N/A' if the element is missing, null if it is empty
    AMOUNT = auto()  # 0.0 if missing; a non-decimal value rejects the document
    LEVIED = auto()  # an amount that is read only if its group has a tax base
    CHARGE = (
        auto()
    )  # kept as a string: '0' if missing, '0.0' for a document without items


class FlatColumn(NamedTuple):
    """A column definition for the item table."""

    name: str
    kind: ColumnKind
    path: str

    @property
    def steps(self) -> list[str]:
        """The path steps of the element's ancestor groups."""
        return self.path.split("/")[:-1]

    @property
    def elements(self) -> list[str]:
        """The source element name, followed by its fallbacks."""
        return self.path.split("/")[-1].split("|")

    @property
    def is_number(self) -> bool:
        return self.kind in (ColumnKind.AMOUNT, ColumnKind.LEVIED)

    @property
    def is_attribute(self) -> bool:
        return "@" in self.path

    @property
    def is_per_item(self) -> bool:
        return self.path.startswith("det/")


TEXT, AMOUNT, LEVIED, CHARGE = ColumnKind

_COLUMN_SPECS = (
    ("chave_acesso", TEXT, "@Id"),
    ("numero_factura", TEXT, "ide/nNF|nCT"),
    ("ide_serie", TEXT, "ide/serie"),
    ("ide_mod", TEXT, "ide/mod"),
    ("ide_cuf", TEXT, "ide/cUF"),
    ("ide_data_emissao", TEXT, "ide/dhEmi"),
    ("ide_cmunicipio", TEXT, "ide/cMunFG"),
    ("ide_nfref", TEXT, "ide/NFref/refNFe|refNF"),
    ("emisor_cnpj", TEXT, "emit/CNPJ"),
    ("emisor_ie", TEXT, "emit/IE"),
    ("emisor_razao_social", TEXT, "emit/xNome"),
    ("emisor_cmunicipio", TEXT, "emit/enderEmit/cMun"),
    ("emisor_uf", TEXT, "emit/enderEmit/UF"),
    ("emisor_fone", TEXT, "emit/enderEmit/fone"),
    ("emisor_cep", TEXT, "emit/enderEmit/CEP"),
    ("emisor_cpais", TEXT, "emit/enderEmit/cPais"),
    ("emisor_nro", TEXT, "emit/enderEmit/nro"),
    ("emisor_xbairro", TEXT, "emit/enderEmit/xBairro"),
    ("emisor_xlgr", TEXT, "emit/enderEmit/xLgr"),
    ("emisor_xmun", TEXT, "emit/enderEmit/xMun"),
    ("emisor_xfant", TEXT, "emit/enderEmit/xFant"),
    ("cliente_cnpj_cpf", TEXT, "dest/CNPJ|CPF"),
    ("cliente_nome", TEXT, "dest/xNome"),
    ("cliente_ie", TEXT, "dest/IE"),
    ("cliente_cmunicipio", TEXT, "dest/enderDest/cMun"),
    ("cliente_uf", TEXT, "dest/enderDest/UF"),
    ("cliente_cep", TEXT, "dest/enderDest/CEP"),
    ("cliente_nro", TEXT, "dest/enderDest/nro"),
    ("cliente_xbairro", TEXT, "dest/enderDest/xBairro"),
    ("cliente_xcpl", TEXT, "dest/enderDest/xCpl"),
    ("cliente_xlgr", TEXT, "dest/enderDest/xLgr"),
    ("cliente_xmun", TEXT, "dest/enderDest/xMun"),
    ("cliente_fone", TEXT, "dest/enderDest/fone"),
    ("total_valor_produtos", AMOUNT, "total/ICMSTot/vProd"),
    ("total_desconto", AMOUNT, "total/ICMSTot/vDesc"),
    ("total_vnf", AMOUNT, "total/ICMSTot/vNF"),
    ("total_vfcp", AMOUNT, "total/ICMSTot/vFCP"),
    ("total_vipi", AMOUNT, "total/ICMSTot/vIPI"),
    ("total_vbc", AMOUNT, "total/ICMSTot/vBC"),
    ("total_vst", AMOUNT, "total/ICMSTot/vST"),
    ("total_vfcpst", AMOUNT, "total/ICMSTot/vFCPST"),
    ("total_vfcpstret", AMOUNT, "total/ICMSTot/vFCPSTRet"),
    ("ide_cdv", TEXT, "ide/cDV"),
    ("ide_dhsaienti", TEXT, "ide/dhSaiEnti"),
    ("ide_indfinal", TEXT, "ide/indFinal"),
    ("ide_tpemis", TEXT, "ide/tpEmis"),
    ("ide_tpnf", TEXT, "ide/tpNF"),
    ("total_vbcst", AMOUNT, "total/ICMSTot/vBCST"),
    ("total_vcofins", AMOUNT, "total/ICMSTot/vCOFINS"),
    ("total_vfrete", AMOUNT, "total/ICMSTot/vFrete"),
    ("total_vicms", AMOUNT, "total/ICMSTot/vICMS"),
    ("total_vicmsdeson", AMOUNT, "total/ICMSTot/vICMSDeson"),
    ("total_voutro", AMOUNT, "total/ICMSTot/vOutro"),
    ("total_vpis", AMOUNT, "total/ICMSTot/vPIS"),
    ("total_vseg", AMOUNT, "total/ICMSTot/vSeg"),
    ("cte_ide_cfop", TEXT, "ide/CFOP"),
    ("cte_ide_cdv", TEXT, "ide/cDV"),
    ("cte_infcte", TEXT, "@Id"),
    ("cte_rem_cnpj", TEXT, "rem/CNPJ"),
    ("cte_rem_ie", TEXT, "rem/IE"),
    ("cte_rem_xnome", TEXT, "rem/xNome"),
    ("cte_rem_xfant", TEXT, "rem/xFant"),
    ("cte_rem_fone", TEXT, "rem/fone"),
    ("cte_rem_email", TEXT, "rem/email"),
    ("cte_rem_enderreme_xlgr", TEXT, "rem/enderReme/xLgr"),
    ("cte_rem_enderreme_nro", TEXT, "rem/enderReme/nro"),
    ("cte_rem_enderreme_xbairro", TEXT, "rem/enderReme/xBairro"),
    ("cte_rem_enderreme_cmun", TEXT, "rem/enderReme/cMun"),
    ("cte_rem_enderreme_xmun", TEXT, "rem/enderReme/xMun"),
    ("cte_rem_enderreme_cep", TEXT, "rem/enderReme/CEP"),
    ("cte_rem_enderreme_uf", TEXT, "rem/enderReme/UF"),
    ("cte_rem_enderreme_cpais", TEXT, "rem/enderReme/cPais"),
    ("cte_dest_cpf", TEXT, "dest/CPF"),
    ("cte_dest_xnome", TEXT, "dest/xNome"),
    ("cte_dest_email", TEXT, "dest/email"),
    ("cte_dest_enderdest_xlgr", TEXT, "dest/enderDest/xLgr"),
    ("cte_dest_enderdest_nro", TEXT, "dest/enderDest/nro"),
    ("cte_dest_enderdest_xbairro", TEXT, "dest/enderDest/xBairro"),
    ("cte_dest_enderdest_cmun", TEXT, "dest/enderDest/cMun"),
    ("cte_dest_enderdest_xmun", TEXT, "dest/enderDest/xMun"),
    ("cte_dest_enderdest_cep", TEXT, "dest/enderDest/CEP"),
    ("cte_dest_enderdest_uf", TEXT, "dest/enderDest/UF"),
    ("cte_dest_enderdest_cpais", TEXT, "dest/enderDest/cPais"),
    ("produto_sku", TEXT, "det/prod/cProd"),
    ("produto_nro_item", TEXT, "det/@nItem"),
    ("produto_nome", TEXT, "det/prod/xProd"),
    ("produto_cfop", TEXT, "det/prod/CFOP"),
    ("produto_cest", TEXT, "det/prod/CEST"),
    ("produto_ean", TEXT, "det/prod/cEAN"),
    ("produto_frete", CHARGE, "det/prod/vFrete"),
    ("produto_vseg", CHARGE, "det/prod/vSeg"),
    ("produto_ncm", TEXT, "det/prod/NCM"),
    ("produto_icms_cst", TEXT, "det/imposto/ICMS/*/CST|CSOSN"),
    ("produto_icms_vbc", AMOUNT, "det/imposto/ICMS/*/vBC"),
    ("produto_icms_picms", LEVIED, "det/imposto/ICMS/*/pICMS"),
    ("produto_icms_vicms", LEVIED, "det/imposto/ICMS/*/vICMS"),
    ("produto_icms_vfcp", AMOUNT, "det/imposto/ICMS/*/vFCP"),
    ("produto_pis_cst", TEXT, "det/imposto/PIS/*/CST"),
    ("produto_pis_vbc", AMOUNT, "det/imposto/PIS/*/vBC"),
    ("produto_pis_ppis", LEVIED, "det/imposto/PIS/*/pPIS"),
    ("produto_pis_vpis", LEVIED, "det/imposto/PIS/*/vPIS"),
    ("produto_cofins_cst", TEXT, "det/imposto/COFINS/*/CST"),
    ("produto_cofins_vbc", AMOUNT, "det/imposto/COFINS/*/vBC"),
    ("produto_cofins_pcofins", LEVIED, "det/imposto/COFINS/*/pCOFINS"),
    ("produto_cofins_vcofins", LEVIED, "det/imposto/COFINS/*/vCOFINS"),
    ("produto_ipi_cst", TEXT, "det/imposto/IPI/IPI*/CST"),
    ("produto_ipi_vbc", AMOUNT, "det/imposto/IPI/IPI*/vBC"),
    ("produto_ipi_pipi", AMOUNT, "det/imposto/IPI/IPI*/pIPI"),
    ("produto_ipi_vipi", AMOUNT, "det/imposto/IPI/IPI*/vIPI"),
    ("produto_difal_vfcpufdest", AMOUNT, "det/imposto/ICMSUFDest/vFCPUFDest"),
    ("produto_difal_vicmsufdest", AMOUNT, "det/imposto/ICMSUFDest/vICMSUFDest"),
    ("produto_cantidad", AMOUNT, "det/prod/qCom"),
    ("produto_unidad", TEXT, "det/prod/uCom"),
    ("produto_valor_unitario", AMOUNT, "det/prod/vUnCom"),
    ("produto_valor_total", AMOUNT, "det/prod/vProd"),
    ("produto_desconto", AMOUNT, "det/prod/vDesc"),
    ("produto_cbenef", TEXT, "det/prod/cBenef"),
    ("produto_ceantrib", TEXT, "det/prod/cEANTrib"),
    ("produto_qtrib", AMOUNT, "det/prod/qTrib"),
    ("produto_utrib", TEXT, "det/prod/uTrib"),
    ("produto_vuntrib", AMOUNT, "det/prod/vUnTrib"),
    ("produto_difal_pfcpufdest", AMOUNT, "det/imposto/ICMSUFDest/pFCPUFDest"),
    ("produto_difal_picmsinter", AMOUNT, "det/imposto/ICMSUFDest/pICMSInter"),
    ("produto_difal_picmsufdest", AMOUNT, "det/imposto/ICMSUFDest/pICMSUFDest"),
    ("produto_difal_vicmsufremet", AMOUNT, "det/imposto/ICMSUFDest/vICMSUFRemet"),
    ("produto_icms_csosn", TEXT, "det/imposto/ICMS/*/CSOSN"),
    ("produto_icms_orig", TEXT, "det/imposto/ICMS/*/orig"),
    ("produto_icms_picmsefet", AMOUNT, "det/imposto/ICMS/*/pICMSEfet"),
    ("produto_icms_picmsst", AMOUNT, "det/imposto/ICMS/*/pICMSST"),
    ("produto_icms_predbc", AMOUNT, "det/imposto/ICMS/*/pRedBC"),
    ("produto_icms_pst", AMOUNT, "det/imposto/ICMS/*/pST"),
    ("produto_icms_vbcefet", AMOUNT, "det/imposto/ICMS/*/vBCEfet"),
    ("produto_icms_vbcfcpstret", AMOUNT, "det/imposto/ICMS/*/vBCFCPSTRet"),
    ("produto_icms_vbcst", AMOUNT, "det/imposto/ICMS/*/vBCST"),
    ("produto_icms_vbcstret", AMOUNT, "det/imposto/ICMS/*/vBCSTRet"),
    ("produto_icms_vicmsdeson", AMOUNT, "det/imposto/ICMS/*/vICMSDeson"),
    ("produto_icms_vicmsefet", AMOUNT, "det/imposto/ICMS/*/vICMSEfet"),
    ("produto_icms_vicmsst", AMOUNT, "det/imposto/ICMS/*/vICMSST"),
    ("produto_icms_vicmsstret", AMOUNT, "det/imposto/ICMS/*/vICMSSTRet"),
    ("produto_icms_vicmssubstituto", AMOUNT, "det/imposto/ICMS/*/vICMSSubstituto"),
    ("produto_pis_pisst", AMOUNT, "det/imposto/PIS/PISST/vPIS"),
    ("produto_pis_pisqtde", TEXT, "det/imposto/PIS/*/PISQtde"),
)

COLUMNS = tuple(FlatColumn(*spec) for spec in _COLUMN_SPECS)

# The local issue date, derived from ``ide_data_emissao``.
PARTITION_COLUMN = "data_emissao"

LINE_SCHEMA = StructType(
    [
        StructField(column.name, DoubleType() if column.is_number else StringType())
        for column in COLUMNS
    ]
    + [StructField(PARTITION_COLUMN, StringType())]
)

# ``LEVIED`` amounts are read only if their group contains this element.
TAX_BASE_TAG = "vBC"

# Repeatable groups. All items are read, but only the first document reference is used.
ITEM_TAG = "det"
DOCUMENT_REFERENCE_TAG = "NFref"

# Groups treated as missing when their only occurrence is empty. Any other empty group rejects the document.
ALLOWED_EMPTY_TAGS = frozenset(
    {"ICMS", "COFINS", "IPI", ITEM_TAG, DOCUMENT_REFERENCE_TAG}
)

# Document models: invoice and consumer invoice, bill of lading, transport service.
INVOICE_MODELS = ("55", "65")
CONSUMER_MODEL = "65"
FREIGHT_MODEL = "57"
TRANSPORT_SERVICE_MODEL = "67"
TRANSPORT_MODELS = (FREIGHT_MODEL, TRANSPORT_SERVICE_MODEL)
