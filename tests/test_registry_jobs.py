"""Jobs over the stored registry, on small made-up tables with expected rows written by hand."""

from __future__ import annotations

from registry_engine.plans.campaigns import campaign_lead_lists
from registry_engine.plans.changes import snapshot_changes
from registry_engine.plans.dashboard import dashboard_figures
from registry_engine.plans.dossiers import company_dossiers
from registry_engine.plans.mailing import mailing_list
from registry_engine.plans.ownership import ultimate_owners
from registry_engine.plans.refresh import update_registry
from registry_engine.plans.survival import business_survival
from registry_engine.schemas import layout_schema


def table(spark, name, *rows):
    """A table of layout ``name``; columns that a row leaves out are null."""
    schema = layout_schema(name)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def est(root, order="0001", **values):
    return {"cnpj_basico": root, "cnpj_ordem": order, "cnpj_dv": "00", "situacao_cadastral": "02"} | values


def codes(spark, name, *pairs):
    return table(spark, name, *[{"codigo": c, "descricao": d} for c, d in pairs])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_survival_counts_each_closing_year(spark):
    def closed(root, year):
        return est(root, data_inicio_atividade="20010101", situacao_cadastral="08", data_situacao_cadastral=year)

    data = table(spark, "estabelecimentos", closed("1", "20030101"), closed("2", "20030201"), closed("3", "20050101"),
                 closed("4", "0"), est("5", data_inicio_atividade="20010505"),
                 est("6", data_inicio_atividade="20010505", situacao_cadastral=None),
                 est("7", data_inicio_atividade="19990101"), est("8", data_inicio_atividade="20100101"))
    assert rows(business_survival(data)) == [(2001, 2003, 5, 2, 3, 0.6), (2001, 2005, 5, 1, 2, 0.4)]
    assert rows(business_survival(data.limit(0))) == []


def test_mailing_list_merges_spellings_and_drops_unusable(spark):
    mail = [" Ana@x.br ", "ana@X.BR\t", "a b@x.br", "a@@x.br", "@x.br", "", None, "zé@x.br"]
    data = table(spark, "estabelecimentos",
                 *[est(str(8 - i), correio_eletronico=m) for i, m in enumerate(mail)],
                 est("8", "0002", correio_eletronico="ana@x.br"), est("9", correio_eletronico="no@company.br"),
                 est("7", "0003", correio_eletronico="closed@x.br", situacao_cadastral="08"))
    companies = table(spark, "empresas", *[{"cnpj_basico": str(i), "razao_social": f"C{i}"} for i in (*range(1, 9), 8)])
    assert rows(mailing_list(companies, data)) == [
        ("ana@x.br", 3, 2, "00000007000100", "C7"), ("zé@x.br", 1, 1, "00000001000100", "C1")]


def test_dossiers_nest_sorted_entries_and_keep_companies_without_any(spark):
    companies = table(spark, "empresas", {"cnpj_basico": "1", "razao_social": "A"}, {"cnpj_basico": "2"})
    data = table(spark, "estabelecimentos", est("1", "0002", uf="SP", municipio="7"), est("1", municipio="9"))
    partner = {"cnpj_basico": "1", "nome_socio": "Zoe", "qualificacao_socio": "5"}
    people = table(spark, "socios", partner, partner, partner | {"nome_socio": None})
    simples = table(spark, "simples", {"cnpj_basico": "1", "opcao_simples": "S"})
    got = rows(company_dossiers(companies, data, people, simples, codes(spark, "municipios", (" 7 ", "City ")),
                                codes(spark, "qualificacoes", ("5", "Owner"))))
    assert got == [
        ("1", "A", "S", None, [("00000001000100", None, "02", None, None), ("00000001000200", None, "02", "SP", "City")],
         [(None, None, "Owner"), ("Zoe", None, "Owner")]),
        ("2", None, None, None, [], [])]


def test_owners_pass_through_chains_and_circles(spark, tmp_path):
    def holds(company, kind, name, number=None):
        return {"cnpj_basico": company, "identificador_socio": kind, "nome_socio": name, "cnpj_cpf_socio": number}

    a, b, c = "00000001", "00000002", "00000003"
    data = table(spark, "socios", holds(a, "1", "B", b + "000100"), holds(b, "1", "C", c + "000100"),
                 holds(c, "1", "A", a + "000100"), holds(c, "2", "Ana", "x"), holds(c, "2", "Ana", "x"),
                 holds(a, "3", None), holds("00000004", "1", "short", "123"), holds("00000005", None, "ignored"))
    assert rows(ultimate_owners(data, str(tmp_path / "a"))) == sorted([
        (c, "Ana", "x", 1), (b, "Ana", "x", 2), (a, "Ana", "x", 3),
        (a, None, None, 1), (c, None, None, 2), (b, None, None, 3)], key=repr)
    assert rows(ultimate_owners(data.limit(0), str(tmp_path / "b"))) == []


def test_update_replaces_by_key_and_can_be_repeated(spark, tmp_path):
    stored = {"paises": codes(spark, "paises", ("1", "old"), ("2", "kept"), (None, "null key"), ("1", "old")),
              "motivos": codes(spark, "motivos", ("1", "kept"))}
    batch = {"paises": codes(spark, "paises", ("1", "new"), ("3", "added"), ("3", "added"), (None, "renewed")),
             "motivos": codes(spark, "motivos")}
    assert rows(update_registry(stored, batch, str(tmp_path / "a"))) == [("motivos", 0, 0, 1), ("paises", 3, 4, 5)]
    updated = {t: spark.read.parquet(str(tmp_path / "a" / f"{t}.parquet")) for t in stored}
    assert rows(updated["paises"]) == sorted([("1", "new"), ("2", "kept"), ("3", "added"), ("3", "added"),
                                              (None, "renewed")], key=repr)
    again = update_registry(updated, batch, str(tmp_path / "b"))
    assert rows(again) == [("motivos", 0, 0, 1), ("paises", 4, 4, 5)]
    assert rows(spark.read.parquet(str(tmp_path / "b" / "paises.parquet"))) == rows(updated["paises"])


def test_dashboard_figures_hold_all_sections_and_zero_totals(spark):
    data = table(spark, "estabelecimentos", est("1", uf="SP", cnae_fiscal_principal="1", data_inicio_atividade="20200101"),
                 est("2", uf="", situacao_cadastral="08"))
    none = table(spark, "empresas")
    cnaes = codes(spark, "cnaes", ("1", None))
    assert rows(dashboard_figures(none, data, cnaes)) == sorted([
        ("totals", "companies", 0), ("totals", "establishments", 2), ("totals", "active", 1), ("states", "SP", 1),
        ("activities", None, 1), ("years", "2020", 1)], key=repr)
    assert [r[2] for r in rows(dashboard_figures(none, data.limit(0), cnaes))] == [0, 0, 0]


def test_campaigns_cut_each_list_by_itself(spark):
    data = table(spark, "estabelecimentos",
                 *[est(str(i), uf="SP", cnae_fiscal_principal="10", correio_eletronico="a@b" if i % 2 else " ")
                   for i in range(1, 8)], est("8", uf="RJ", cnae_fiscal_principal="10"))
    companies = table(spark, "empresas", *[
        {"cnpj_basico": str(i), "porte_empresa": "01", "capital_social": f"{i}00,00"} for i in range(1, 9)])
    asked = spark.createDataFrame(
        [("mail", ["10", "10"], ["SP"], ["01"], True, True, False, 0.0, 3), ("rich", ["10"], [], None, True, False, False, 700.0, 9),
         ("open", ["10"], ["RJ"], None, None, None, None, None, None), ("none", [], ["SP"], [], True, False, False, 0.0, 9), ("null", None, ["SP"], [], True, False, False, 0.0, 9)],
        "campaign string, activities array<string>, states array<string>, sizes array<string>, active_only boolean,"
        "require_email boolean, require_phone boolean, min_capital double, max_leads int")
    got = campaign_lead_lists(asked, companies, data, codes(spark, "municipios")).select("campaign", "cnpj_completo")
    assert [(c, int(i[:8])) for c, i in rows(got)] == [("mail", 1), ("mail", 3), ("mail", 5), ("open", 8), ("rich", 7), ("rich", 8)]


def test_snapshot_changes_name_the_columns(spark):
    older = table(spark, "estabelecimentos", est("1", uf="SP"), est("1", uf="SP"), est("2", bairro=""), est("3", uf="RJ"),
                  est("5", data_situacao_cadastral="20200101"))
    newer = table(spark, "estabelecimentos", est("1", uf="SP"), est("2"), est("3", uf="rj", cep="1"), est("4"),
                  est("5", data_situacao_cadastral="20200101"), est("5", data_situacao_cadastral="20210101", uf="MG"))
    found = [(r.cnpj_basico, r.change, r.changed_columns) for r in snapshot_changes(older, newer).orderBy("cnpj_basico").collect()]
    assert found == [("2", "changed", ["bairro"]), ("3", "changed", ["cep", "uf"]), ("4", "added", []),
                     ("5", "changed", ["data_situacao_cadastral", "uf"])]
    assert [r.change for r in snapshot_changes(newer, older).orderBy("cnpj_basico").collect()] == [
        "changed", "changed", "removed", "changed"]
