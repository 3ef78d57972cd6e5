"""A small made-up site: its pages, and the days on which they were fetched."""

import datetime as dt

BASE = "https://docs.example.org"


def day(n, hour=0):
    return dt.datetime(2025, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def page(body, title="Page"):
    return f'<html><head><title>{title}</title></head><body><main id="main"><div id="contenu">{body}</div></main></body></html>'


def listing(*files, title="Avis 2025"):
    boxes = "".join(f'<div class="texteencadre-spip"><a class="fr-download__link" href="{f}">Port de {f}</a></div>' for f in files)
    return page(f'<div class="contenu-article"><div class="texte-article">{boxes}</div></div>', title)


HOME = page(
    '<div class="liste-rubriques">'
    '<div class="item-liste-rubriques-seule"><a class="fr-tile__link" href="/saisines/">Les saisines</a></div>'
    '<div class="rubrique_avec_sous-rubriques"><h3 class="fr-tile__title">Avis rendus</h3>'
    '<a class="lien-sous-rubrique" href="/avis/">Avis 2025</a></div>'
    '<div class="rubrique_avec_sous-rubriques"><h3 class="fr-tile__title">Examen au cas par cas et autres décisions</h3>'
    '<a class="lien-sous-rubrique" href="/cas/">Décisions de cas par cas sur des projets</a></div></div>'
)
CARDS = page('<a class="fr-card__link" href="/avis/2025">2025</a><a class="fr-card__link" href="/avis/2024">2024</a>')
OPTIONS = page('<a class="fr-tile__link" href="/cas/now">Dossiers 2025</a><a class="fr-tile__link" href="/cas/old">Archives</a>')
GOOD = "Wed, 01 Jan 2025 10:00:00 GMT"
