"""Financial statement columns, column groups and input table schemas."""

# Column name, data type, and source header in workbooks and CSV exports.
STATEMENT_FIELDS = (
    ("firm_id", "bigint", "numtiers"),
    ("fiscal_year", "int", "Annee"),
    ("is_default", "int", "defaut"),
    ("founded_on", "string", "DATE_DE_CREATION_ENTREP"),
    ("revenue", "double", "CHIFFRE_AFFAIRES"),
    ("net_income", "double", "RESULTAT_NET"),
    ("total_assets", "double", "TOTAL_ACTIF"),
    ("equity", "double", "CAPITAUX_PROPRES"),
    ("current_liabilities", "double", "PASSIF_CIRCULANT"),
    ("net_cash", "double", "TRESORIE_NETTE"),
    ("financial_debt", "double", "DETTE_FINANCIERE"),
    ("sector", "string", "Secteurs"),
    ("reputation", "string", "REPUTATION"),
    ("competition", "string", "NIVEAU_COMPETITIVITE"),
    ("reporting_quality", "string", "QUALITE_INFORMATION_FINANCIERE"),
    ("client_diversity", "string", "DIVERSITE_CLIENTS"),
    ("supplier_diversity", "string", "DIVERSITE_FOURNISSEURS"),
    ("social_impact", "string", "IMPACT_SOCIAUX_ENVIRONNEMENTAL"),
    ("management_experience", "string", "EXPERIENCE_MANAGEMENT_MOYENNE_DIRIGEANT"),
    ("management_structure", "string", "STRUCTUREDUMANAGEMENT"),
    ("support", "string", "SUPPORT"),
    ("market_position", "string", "POSITIONNEMENTMARCHE"),
    ("legal_form", "string", "Categorie_juridique"),
    ("is_listed", "int", "Cote en bourse"),
    ("in_group", "int", "Appartenance a un groupe"),
)
STATEMENT_TYPES = {name: dtype for name, dtype, _ in STATEMENT_FIELDS}
STATEMENT_COLUMNS = tuple(STATEMENT_TYPES)
STATEMENT_HEADERS = tuple(header for _, _, header in STATEMENT_FIELDS)
STATEMENT_KEY = ("firm_id", "fiscal_year")
ROW_ID_COLUMNS = ("row_id", *STATEMENT_KEY)
# Placeholder IDs shared by all unidentified borrowers. They do not refer to real firms.
CATCH_ALL_FIRMS = (999_999,)

AMOUNTS = tuple(name for name, dtype in STATEMENT_TYPES.items() if dtype == "double")
LABELS = tuple(
    name
    for name, dtype in STATEMENT_TYPES.items()
    if dtype == "string" and name != "founded_on"
)
QUALITATIVE = (*LABELS, "is_listed", "in_group")

# These amounts are never zero in practice, so zero indicates a missing value.
BALANCE_AMOUNTS = ("equity", "total_assets", "current_liabilities")

# Ratio name -> (numerator, denominator).
RATIO_TERMS = {
    "net_margin": ("net_income", "revenue"),
    "return_on_assets": ("net_income", "total_assets"),
    "equity_ratio": ("equity", "total_assets"),
    "cash_ratio": ("net_cash", "current_liabilities"),
    "asset_turnover": ("revenue", "total_assets"),
}
RATIOS = tuple(RATIO_TERMS)
RATIO_AMOUNTS = tuple(
    name for name in AMOUNTS if any(name in terms for terms in RATIO_TERMS.values())
)
RATIO_BINS = tuple(f"{name}_bin" for name in RATIOS)

CODED_LABELS = ("competition", "reporting_quality", "reputation", "sector")
PANEL_COVARIATES = (*CODED_LABELS, *RATIO_BINS)
COHORT_COVARIATES = (*CODED_LABELS, *RATIOS)

TABLES = {
    "firm_years": {"row_id": "bigint", **STATEMENT_TYPES},
    "filings": {"filing_id": "bigint", "filed_at": "timestamp_ntz", **STATEMENT_TYPES},
    "workbooks": {
        "workbook_id": "bigint",
        "file_name": "string",
        "file_bytes": "binary",
    },
    "export_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "cohort": {
        "record_id": "bigint",
        "firm_id": "bigint",
        "age": "double",
        "is_default": "int",
        **dict.fromkeys(CODED_LABELS, "int"),
        **dict.fromkeys(RATIOS, "double"),
    },
    "outside_scores": {
        "score_id": "bigint",
        "row_id": "bigint",
        "scorer": "string",
        "score": "double",
        "is_default": "int",
    },
    "label_fixes": {
        "found_text": "string",
        "label_name": "string",
        "fixed_text": "string",
    },
}
