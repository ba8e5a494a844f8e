"""Every job that has a reference SQL statement returns exactly the rows of that statement."""

from __future__ import annotations

import pytest

from cadastra.operators.cleanse import private_companies, state_subset
from cadastra.operators.panel import format_panel_export
from cadastra.plans import analytics, companies, diligence, entities, files, history, market, network, outcomes, panel, quality
from conftest import duck_for, rows_of, sql_rows

CASES = [
    ("clean_empresa", lambda s, r: entities.cleaned(s, r, "empresa"), entities.CLEAN_EMPRESA_SQL),
    ("clean_estabelecimento", lambda s, r: entities.cleaned(s, r, "estabelecimento"),
     entities.CLEAN_ESTABELECIMENTO_SQL),
    ("clean_socio", lambda s, r: entities.cleaned(s, r, "socio"), entities.CLEAN_SOCIO_SQL),
    ("clean_simples", lambda s, r: entities.cleaned(s, r, "simples"), entities.CLEAN_SIMPLES_SQL),
    ("build_panel", panel.panel_frame, panel.BUILD_PANEL_SQL),
    ("active_regime_counts", panel.active_regime_counts, panel.ACTIVE_REGIME_COUNTS_SQL),
    ("table_counts", panel.table_counts, panel.TABLE_COUNTS_SQL),
    ("panel_distribution", panel.panel_distribution, panel.PANEL_DISTRIBUTION_SQL),
    ("top_states", panel.top_states, panel.TOP_STATES_SQL),
    ("normalize_simples_options", analytics.normalize_simples_options, analytics.NORMALIZE_SIMPLES_OPTIONS_SQL),
    ("regime_transitions", analytics.regime_transitions, analytics.REGIME_TRANSITIONS_SQL),
    ("partner_age_profile", analytics.partner_age_profile, analytics.PARTNER_AGE_PROFILE_SQL),
    ("business_rules_simples", quality.business_rules_simples, quality.BUSINESS_RULES_SIMPLES_SQL),
    ("regime_flags", analytics.regime_flags, analytics.REGIME_FLAGS_SQL),
    ("regime_situation", analytics.regime_situation, analytics.REGIME_SITUATION_SQL),
    ("openings_by_month_state", analytics.openings_by_month_state, analytics.OPENINGS_BY_MONTH_STATE_SQL),
    ("regime_tenure", analytics.regime_tenure, analytics.REGIME_TENURE_SQL),
    ("branch_counts_per_company", analytics.branch_counts_per_company, analytics.BRANCH_COUNTS_PER_COMPANY_SQL),
    ("multi_company_partners", analytics.multi_company_partners, analytics.MULTI_COMPANY_PARTNERS_SQL),
    ("capital_by_size_and_nature", analytics.capital_by_size_and_nature,
     analytics.CAPITAL_BY_SIZE_AND_NATURE_SQL),
    ("profile_codes", analytics.profile_codes, analytics.PROFILE_CODES_SQL),
    ("count_categories", analytics.count_categories, analytics.COUNT_CATEGORIES_SQL),
    ("preview_lookup", analytics.preview_lookup, analytics.PREVIEW_LOOKUP_SQL),
    ("search_lookup", analytics.search_lookup, analytics.SEARCH_LOOKUP_SQL),
    ("secondary_activity_counts", analytics.secondary_activity_counts, analytics.SECONDARY_ACTIVITY_COUNTS_SQL),
    ("audit_archives", files.audit_archives, files.AUDIT_ARCHIVES_SQL),
    ("select_inputs", files.select_inputs, files.SELECT_INPUTS_SQL),
    ("audit_outputs", files.audit_outputs, files.AUDIT_OUTPUTS_SQL),
    ("publish_catalog", files.publish_catalog, files.PUBLISH_CATALOG_SQL),
    ("pending_files", files.pending_files, files.PENDING_FILES_SQL),
    ("validate_simples", quality.validate_simples, quality.VALIDATE_SIMPLES_SQL),
    ("validate_empresa", quality.validate_empresa, quality.VALIDATE_EMPRESA_SQL),
    ("validate_socio", quality.validate_socio, quality.VALIDATE_SOCIO_SQL),
    ("validation_summary", quality.validation_summary, quality.VALIDATION_SUMMARY_SQL),
    ("top_errors", quality.top_errors, quality.TOP_ERRORS_SQL),
    ("lines_per_archive", history.lines_per_archive, history.LINES_PER_ARCHIVE_SQL),
    ("duplicate_key_report", history.duplicate_key_report, history.DUPLICATE_KEY_REPORT_SQL),
    ("snapshot_changes", history.snapshot_changes, history.SNAPSHOT_CHANGES_SQL),
    ("upsert_current_establishments", history.upsert_current_establishments, history.UPSERT_CURRENT_ESTABLISHMENTS_SQL),
    ("write_private_companies", lambda s, r: private_companies(entities.cleaned(s, r, "empresa")),
     entities.WRITE_PRIVATE_COMPANIES_SQL),
    ("write_state_subsets", lambda s, r: state_subset(entities.cleaned(s, r, "estabelecimento"), " sp "),
     entities.WRITE_STATE_SUBSETS_SQL),
    ("filter_panel", panel.filter_panel_rows, panel.FILTER_PANEL_SQL),
    ("business_rules_empresa", quality.business_rules_empresa, quality.BUSINESS_RULES_EMPRESA_SQL),
    ("business_rules_socio", quality.business_rules_socio, quality.BUSINESS_RULES_SOCIO_SQL),
    ("audit_identifiers", quality.audit_identifiers, quality.AUDIT_IDENTIFIERS_SQL),
    ("validate_code_lookups", quality.validate_code_lookups, quality.VALIDATE_CODE_LOOKUPS_SQL),
    ("validate_estabelecimento_types", quality.validate_estabelecimento_types,
     quality.VALIDATE_ESTABELECIMENTO_TYPES_SQL),
    ("validate_all_entities", quality.validate_all_entities, quality.VALIDATE_ALL_ENTITIES_SQL),
    ("validate_panel", panel.validate_panel_rows, quality.VALIDATE_PANEL_SQL),
    ("enrich_partner_role", analytics.enrich_partner_role, analytics.ENRICH_PARTNER_ROLE_SQL),
    ("enrich_legal_nature", analytics.enrich_legal_nature, analytics.ENRICH_LEGAL_NATURE_SQL),
    ("closures_by_reason_year", analytics.closures_by_reason_year, analytics.CLOSURES_BY_REASON_YEAR_SQL),
    ("establishments_by_section_region", analytics.establishments_by_section_region,
     analytics.ESTABLISHMENTS_BY_SECTION_REGION_SQL),
    ("entity_flags", analytics.entity_flags, analytics.ENTITY_FLAGS_SQL),
    ("format_identifiers", analytics.format_identifiers, analytics.FORMAT_IDENTIFIERS_SQL),
    ("normalize_partner_records", analytics.normalize_partner_records, analytics.NORMALIZE_PARTNER_RECORDS_SQL),
    ("enrich_reason", analytics.enrich_reason, analytics.ENRICH_REASON_SQL),
    ("enrich_geography", analytics.enrich_geography, analytics.ENRICH_GEOGRAPHY_SQL),
    ("enrich_activity", analytics.enrich_activity, analytics.ENRICH_ACTIVITY_SQL),
    ("validate_municipio_lookup", quality.validate_municipio_lookup, quality.VALIDATE_MUNICIPIO_LOOKUP_SQL),
    ("validate_cnae_lookup", quality.validate_cnae_lookup, quality.VALIDATE_CNAE_LOOKUP_SQL),
    ("business_rules_estabelecimento", quality.business_rules_estabelecimento,
     quality.BUSINESS_RULES_ESTABELECIMENTO_SQL),
    ("repair_estabelecimento", quality.repair_estabelecimento, quality.REPAIR_ESTABELECIMENTO_SQL),
    ("normalize_establishment_records", analytics.normalize_establishment_records,
     analytics.NORMALIZE_ESTABLISHMENT_RECORDS_SQL),
    ("export_panel_csv", lambda s, r: format_panel_export(panel.panel_frame(s, r)), panel.EXPORT_PANEL_CSV_SQL),
    ("establishments_per_municipality", analytics.establishments_per_municipality,
     analytics.ESTABLISHMENTS_PER_MUNICIPALITY_SQL),
    ("clean_validated_empresa", quality.clean_validated_empresa, quality.CLEAN_VALIDATED_EMPRESA_SQL),
    ("cleaning_report", quality.cleaning_report, quality.CLEANING_REPORT_SQL),
    ("sample_outcomes", quality.sample_outcomes, quality.SAMPLE_OUTCOMES_SQL),
    ("error_details", quality.error_details, quality.ERROR_DETAILS_SQL),
    ("audit_consistency", quality.audit_consistency, quality.AUDIT_CONSISTENCY_SQL),
    ("compact_schema", analytics.compact_schema, analytics.COMPACT_SCHEMA_SQL),
    ("corporate_group_components", network.corporate_group_components, network.CORPORATE_GROUP_COMPONENTS_SQL),
    ("ownership_chain_depth", network.ownership_chain_depth, network.OWNERSHIP_CHAIN_DEPTH_SQL),
    ("final_owners", network.final_owners, network.FINAL_OWNERS_SQL),
    ("establishment_status_history", history.establishment_status_history, history.ESTABLISHMENT_STATUS_HISTORY_SQL),
    ("company_dossier", companies.company_dossier, companies.COMPANY_DOSSIER_SQL),
    ("survival_by_opening_year", companies.survival_by_opening_year, companies.SURVIVAL_BY_OPENING_YEAR_SQL),
    ("clean_validated_estabelecimento", outcomes.clean_validated_estabelecimento, outcomes.CLEAN_VALIDATED_ESTABELECIMENTO_SQL),
    ("clean_validated_socio", outcomes.clean_validated_socio, outcomes.CLEAN_VALIDATED_SOCIO_SQL),
    ("clean_validated_simples", outcomes.clean_validated_simples, outcomes.CLEAN_VALIDATED_SIMPLES_SQL),
    ("validation_error_log", outcomes.validation_error_log, outcomes.VALIDATION_ERROR_LOG_SQL),
    ("partner_authority", analytics.partner_authority, analytics.PARTNER_AUTHORITY_SQL),
    ("panel_status_summary", panel.panel_status_summary, panel.PANEL_STATUS_SUMMARY_SQL),
    ("business_rules_painel", panel.business_rules_painel, panel.BUSINESS_RULES_PAINEL_SQL),
    ("business_stock_by_month", market.business_stock_by_month, market.BUSINESS_STOCK_BY_MONTH_SQL),
    ("nearby_market", market.nearby_market, market.NEARBY_MARKET_SQL),
    ("person_businesses", diligence.person_businesses, diligence.PERSON_BUSINESSES_SQL),
    ("shared_contacts", diligence.shared_contacts, diligence.SHARED_CONTACTS_SQL),
    ("regime_conflicts", diligence.regime_conflicts, diligence.REGIME_CONFLICTS_SQL),
    ("shareable_registry", diligence.shareable_registry, diligence.SHAREABLE_REGISTRY_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, request, folder, name, job, sql):
    root = request.getfixturevalue(folder)
    df = job(spark, root)
    cols, expected = sql_rows(duck_for(root), sql)
    assert df.columns == cols
    assert rows_of(df) == expected
