"""XML views against an independent ElementTree shredder, on the tables and on made-up documents."""

from __future__ import annotations

import datetime as dt
import decimal
import xml.etree.ElementTree as ET

import pandas as pd
import pytest

from conftest import close, rows_of
from tessera.catalog import Tables
from tessera.plans import checks


def local(tag):
    return tag.split("}")[-1]


def parse(doc):
    if doc is None:
        return None
    try:
        return ET.fromstring(doc)
    except ET.ParseError:
        return None


def kids(el, name):
    return [c for c in el if local(c.tag) == name] if el is not None else []


def path_els(el, path):
    cur = [el] if el is not None else []
    for n in path:
        cur = [c for e in cur for c in kids(e, n)]
    return cur


def txt(els):
    for e in els:
        if e.text:
            return e.text
    return None


def cut(s, n):
    return None if s is None else s[:n]


def first(xs):
    return xs[0] if xs else None


def strip(s):
    return None if s is None else s.strip()


def d10(s):
    if s is None:
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None


def same(got: pd.DataFrame, rows: list[tuple]):
    want = pd.DataFrame(rows, columns=got.columns)
    g, w = rows_of(got, list(got.columns)), rows_of(want, list(got.columns))
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert all(close(x, y) for x, y in zip(a, b)), (a, b)


def expect_employment(jc: pd.DataFrame) -> list[tuple]:
    out = []
    for r in jc.itertuples():
        for e in kids(parse(r.resume), "Employment"):
            loc = ["Emp.Location", "Location"]
            out.append((r.jobcandidateid, d10(txt(kids(e, "Emp.StartDate"))), d10(txt(kids(e, "Emp.EndDate"))),
                        cut(txt(kids(e, "Emp.OrgName")), 100), cut(txt(kids(e, "Emp.JobTitle")), 100),
                        txt(kids(e, "Emp.Responsibility")), txt(kids(e, "Emp.FunctionCategory")),
                        txt(kids(e, "Emp.IndustryCategory")), txt(path_els(e, loc + ["Loc.CountryRegion"])),
                        txt(path_els(e, loc + ["Loc.State"])), txt(path_els(e, loc + ["Loc.City"]))))
    return out


def expect_education(jc: pd.DataFrame) -> list[tuple]:
    out = []
    for r in jc.itertuples():
        for e in kids(parse(r.resume), "Education"):
            def f(n, k, e=e):
                return cut(txt(kids(e, n)), k)

            loc = ["Edu.Location", "Location"]
            out.append((r.jobcandidateid, f("Edu.Level", 50), d10(txt(kids(e, "Edu.StartDate"))),
                        d10(txt(kids(e, "Edu.EndDate"))), f("Edu.Degree", 50), f("Edu.Major", 50),
                        f("Edu.Minor", 50), f("Edu.GPA", 5), f("Edu.GPAScale", 5), f("Edu.School", 100),
                        cut(txt(path_els(e, loc + ["Loc.CountryRegion"])), 100),
                        cut(txt(path_els(e, loc + ["Loc.State"])), 100),
                        cut(txt(path_els(e, loc + ["Loc.City"])), 100)))
    return out


def expect_contacts(pp: pd.DataFrame) -> list[tuple]:
    out = []
    for r in pp.itertuples():
        root = parse(r.additionalcontactinfo)
        tel, ad, em = (first(kids(root, n)) for n in ("telephoneNumber", "homePostalAddress", "eMail"))
        si = first(kids(em, "SpecialInstructions"))
        out.append((r.businessentityid, r.firstname, r.middlename, r.lastname, txt(kids(tel, "number")),
                    strip(txt(kids(tel, "SpecialInstructions"))), txt(kids(ad, "Street")),
                    txt(kids(ad, "City")), txt(kids(ad, "StateProvince")), txt(kids(ad, "PostalCode")),
                    txt(kids(ad, "CountryRegion")), txt(kids(ad, "SpecialInstructions")),
                    txt(kids(em, "eMailAddress")), strip(si.text) if si is not None else None,
                    txt(path_els(si, ["telephoneNumber", "number"])), r.rowguid, r.modifieddate))
    return out


def expect_demographics(pp: pd.DataFrame) -> list[tuple]:
    def money(s):
        try:
            return decimal.Decimal(s).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        except (decimal.InvalidOperation, TypeError):
            return None

    def whole(s):
        try:
            return int(s)
        except (TypeError, ValueError):
            return None

    out = []
    for r in pp[pp.demographics.notna()].itertuples():
        root = parse(r.demographics)
        def f(n, root=root):
            return txt(kids(root, n))

        flag = f("HomeOwnerFlag")
        out.append((r.businessentityid, money(f("TotalPurchaseYTD")), d10(f("DateFirstPurchase")),
                    d10(f("BirthDate")), cut(f("MaritalStatus"), 1), cut(f("YearlyIncome"), 30),
                    cut(f("Gender"), 1), whole(f("TotalChildren")), whole(f("NumberChildrenAtHome")),
                    cut(f("Education"), 30), cut(f("Occupation"), 30),
                    True if flag == "1" else (False if flag == "0" else None), whole(f("NumberCarsOwned"))))
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, spark):
    from conftest import data_root
    import os
    return Tables(spark, os.path.join(data_root(), request.param))


def test_check_domains_agrees_with_elementtree(tables):
    got = {(r[0], r[1], r[2]) for r in checks.check_domains(tables).collect()}
    want = set()
    for table, col, key in checks.XML_COLUMNS:
        for r in tables[table].select(key, col).toPandas().itertuples(index=False):
            if r[1] is not None and parse(r[1]) is None:
                want.add((table, col, r[0]))
    assert got == want


# Made-up résumés: namespaces on some elements only, a repeated Address, an entity,
# a job without a title, padded text, and documents that are not well formed.
RESUMES = [
    (1, '<r:Resume xmlns:r="urn:r"><r:Name><r:Name.First> Ana &amp; Bo </r:Name.First></r:Name>'
        '<r:Address><r:Addr.PostalCode>111</r:Addr.PostalCode></r:Address>'
        '<r:Address><r:Addr.Type>Work</r:Addr.Type><r:Addr.PostalCode>222</r:Addr.PostalCode></r:Address>'
        '<r:Employment><r:Emp.OrgName>First Co</r:Emp.OrgName></r:Employment>'
        '<r:Employment><r:Emp.JobTitle>Lead</r:Emp.JobTitle><r:Emp.StartDate>2001-02-03Z</r:Emp.StartDate>'
        '<r:Emp.Location><r:Location><Loc.City>Oslo</Loc.City></r:Location></r:Emp.Location></r:Employment>'
        '</r:Resume>'),
    (2, '<Resume><Name><Name.First>Cut</Name.First></Name'),
    (3, '<a:Resume><Skills>undeclared prefix</Skills></a:Resume>'),
    (4, None),
]
