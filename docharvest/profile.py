"""The markup vocabulary and labels of the harvested sites, as plain data.

A profile names the CSS selectors that locate home-page sections, navigation
tiles, year cards, listing blocks and download links, and the labels that route
them. Sites built on the same template share one profile; another template only
needs another dictionary.
"""

from __future__ import annotations

import copy

DEFAULT_PROFILE = {
    "selectors": {
        # Home page: one section per direct child div of the section list.
        "home_section": "#contenu .liste-rubriques > div",
        "lone_tile": ".item-liste-rubriques-seule",
        "lone_tile_link": ".fr-tile__link",
        "group": ".rubrique_avec_sous-rubriques",
        "group_title": ".fr-tile__title",
        "group_link": ".lien-sous-rubrique",
        # Current-or-archive option pages and year-selection pages.
        "option": "#contenu .fr-tile__link",
        "card": "#contenu .fr-card__link",
        # Listing pages.
        "content_container": "#contenu .contenu-article .texte-article",
        "heading_tag": "h2",
        "box_class": "texteencadre-spip",
        "download_link": "a.fr-download__link",
        "plain_link": "a.spip_out",
        "referral_box": "#main .texte-article .fr-download",
        "paragraph_tag": "p",
        "strong_tag": "strong",
    },
    "labels": {
        # Lone home tile leading to the referral year pages (compared unstripped).
        "referrals_tile": "Les saisines",
        # Home group titles (compared after stripping).
        "opinions_group": "Avis rendus",
        "decisions_group": "Examen au cas par cas et autres décisions",
        # category_local values that select a listing extractor.
        "opinions": "Avis rendus",
        "decisions_prefix": "Décisions de cas par cas",
        "referrals": "Saisines",
    },
}


def default_profile() -> dict:
    return copy.deepcopy(DEFAULT_PROFILE)
