"""Signatures for detecting licenses and reservations of rights.

Patterns are regular expressions over lower-case words joined by single spaces, with punctuation
removed: ``GPL-2.0`` becomes ``gpl 2 0``. Each begins with a literal word, its keyword. Patterns
are written with ``license`` and match ``licence`` too, and ``V`` stands for an optional "version".
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    """A ``pattern`` that indicates ``label``. Where matches overlap, higher ``priority`` wins."""

    label: str
    pattern: str
    priority: int
    confidence: float


# Sentences from the license texts and their standard headers.
_LICENSE_TEXT_PATTERNS = {
    "0bsd": [
        "distribute this software for any purpose with or without fee is hereby granted the"
    ],
    "agpl": ["cooperation with the community in the case of network server software"],
    "apache-2.0": [
        "apache software foundation asf under one or more contributor license agreements",
        "perpetual worldwide non exclusive no charge royalty free irrevocable copyright license",
    ],
    "artistic": ["semblance of artistic control over the development of the package"],
    "beerware": ["buy (?:me|us) a beer in return"],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification",
        "redistributions of source code must retain the above copyright notice",
        "redistributions in binary form must reproduce the above copyright notice",
    ],
    "bsd-3-clause": [
        "endorse or promote products derived from this software without specific"
    ],
    "bsd-4-clause": [
        "advertising materials mentioning features or use of this software must"
    ],
    "bsl-1.0": [
        "solely in the form of machine executable object code generated by a source"
    ],
    "cc0-1.0": ["waived all copyright and related or neighbou?ring rights"],
    "fsfap": [
        "copying and distribution of this file with or without modification are permitted"
    ],
    "gfdl": [
        "invariant sections (?:with )?no front cover texts and (?:with )?no back cover texts"
    ],
    "isc": [
        "distribute this software for any purpose with or without fee is hereby granted provided"
    ],
    "json": ["shall be used for good not evil"],
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy",
        "permission notice shall be included in all copies or substantial portions of the software",
    ],
    "mpl-2.0": ["mpl was not distributed with this file you can obtain one at"],
    "postgresql": [
        "documentation for any purpose without fee and without a written agreement"
    ],
    "unlicense": ["unencumbered software released into the public domain"],
    "zlib": ["altered source versions must be plainly marked as such"],
}

# References to a license by name and version, identifier, or URL.
_VERSION_PATTERNS = {
    "0bsd": ["0bsd", "bsd zero clause(?: license)?", "zero clause bsd(?: license)?"],
    "afl-2.1": ["academic free license V2 1", "afl V2 1"],
    "afl-3.0": ["academic free license V3(?: 0)?", "afl V3 0"],
    "agpl-1.0": ["affero general public license V1(?: 0)?", "agpl V1(?: 0)?"],
    "agpl-3.0": [
        "affero general public license V3(?: 0)?",
        r"affero general public license as published by (?:\S+ ){1,6}version 3",
        "affero gpl V3(?: 0)?",
        "agpl V3(?: 0)?",
        "agplv3",
        "gnu org licenses agpl 3 0",
    ],
    "apache-1.0": ["apache (?:software )?license V1 0"],
    "apache-1.1": [
        "apache (?:software )?license V1 1",
        "spdx license identifier apache 1 1",
    ],
    "apache-2.0": [
        "apache (?:software |public )?license V2(?: 0)?",
        "apache V2(?: 0)? licensed?",
        "apache org licenses license 2 0",
        "spdx license identifier apache 2 0",
    ],
    "apsl-2.0": ["apple public source license V2(?: 0)?", "apsl V2 0"],
    "artistic-1.0": ["artistic license V1(?: 0)?", "artistic 1 0"],
    "artistic-2.0": ["artistic license V2(?: 0)?", "artistic 2 0"],
    "blueoak-1.0.0": ["blue oak model license", "blueoak 1 0 0"],
    "bsd-2-clause": [
        "bsd (?:2|two) clause",
        "2 clause bsd",
        "two clause bsd",
        "simplified bsd license",
        "freebsd license",
    ],
    "bsd-3-clause": [
        "bsd (?:3|three) clause",
        "3 clause bsd",
        "three clause bsd",
        "modified bsd license",
        "revised bsd license",
        "new bsd license",
    ],
    "bsd-4-clause": ["bsd (?:4|four) clause", "4 clause bsd", "original bsd license"],
    "bsl-1.0": ["boost software license(?: V1 0)?", "boost org license 1 0", "bsl 1 0"],
    "busl-1.1": ["business source license(?: V1 1)?", "busl 1 1"],
    "cc-by-2.0": ["cc by 2 0", "creative commons attribution 2 0"],
    "cc-by-2.5": ["cc by 2 5", "creative commons attribution 2 5"],
    "cc-by-3.0": [
        "cc by 3 0",
        "creative commons attribution 3 0",
        "creativecommons org licenses by 3 0",
    ],
    "cc-by-4.0": [
        "cc by 4 0",
        "creative commons attribution 4 0",
        "creativecommons org licenses by 4 0",
    ],
    "cc-by-nc": [
        "cc by nc",
        "creative commons (?:attribution non ?commercial|by nc)",
        "creative commons namensnennung nicht kommerziell",
        "creative commons attribution pas d[ ’]utilisation commerciale",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
        "creativecommons org licenses by nc",
    ],
    "cc-by-nc-nd": [
        "cc by nc nd",
        "creative commons (?:attribution non ?commercial no ?deriv(?:s|atives?)|by nc nd)",
        "creativecommons org licenses by nc nd",
    ],
    "cc-by-nc-sa": [
        "cc by nc sa",
        "creative commons (?:attribution non ?commercial share ?alike|by nc sa)",
        "creativecommons org licenses by nc sa",
    ],
    "cc-by-nd": [
        "cc by nd",
        "creative commons (?:attribution no ?deriv(?:s|atives?)|by nd)",
        "creative commons namensnennung keine bearbeitung(?:en)?",
        "creativecommons org licenses by nd",
    ],
    "cc-by-sa": [
        "cc by sa",
        "creative commons (?:attribution share ?alike|by sa)",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
        "creative commons attribution partage dans les mêmes conditions",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
        "creativecommons org licenses by sa",
    ],
    "cc0-1.0": [
        "cc0(?: 1 0)?",
        "cc zero",
        "creative commons (?:zero|cc0)",
        "creativecommons org publicdomain zero",
    ],
    "cddl-1.0": ["common development and distribution license V1 0", "cddl V1 0"],
    "cddl-1.1": ["common development and distribution license V1 1", "cddl V1 1"],
    "cdla-permissive": [
        "community data license agreement permissive",
        "cdla permissive",
    ],
    "cdla-sharing": ["community data license agreement sharing", "cdla sharing"],
    "cecill-2.1": ["cecill (?:license )?V2 1"],
    "cecill-b": ["cecill b"],
    "cecill-c": ["cecill c"],
    "cpl-1.0": ["common public license(?: V1 0)?"],
    "dl-de-by-2.0": ["datenlizenz deutschland namensnennung", "dl de by 2 0"],
    "ecl-2.0": ["educational community license V2(?: 0)?", "ecl 2 0"],
    "elastic-2.0": ["elastic license V2(?: 0)?"],
    "epl-1.0": [
        "eclipse public license V1(?: 0)?",
        "epl V1 0",
        "eclipse org legal epl v10",
    ],
    "epl-2.0": ["eclipse public license V2(?: 0)?", "epl V2 0"],
    "etalab-2.0": ["license ouverte (?:open license )?V2 0", "etalab 2 0"],
    "eupl-1.1": ["european union public license V1 1", "eupl V1 1"],
    "eupl-1.2": ["european union public license V1 2", "eupl V1 2"],
    "gfdl-1.1": ["gnu free documentation license V1 1", "gfdl V1 1"],
    "gfdl-1.2": ["gnu free documentation license V1 2", "gfdl V1 2"],
    "gfdl-1.3": [
        "gnu free documentation license V1 3",
        "gfdl V1 3",
        "gnu org licenses fdl 1 3",
    ],
    "gpl-1.0": ["general public license V1(?: 0)?", "gpl V1(?: 0)?", "gplv1"],
    "gpl-2.0": [
        "general public license (?:gpl )?V2(?: 0)?",
        r"general public license as published by (?:\S+ ){1,6}version 2",
        "gpl V2(?: 0)?",
        "gplv2",
        "gpl2",
    ],
    "gpl-3.0": [
        "general public license (?:gpl )?V3(?: 0)?",
        r"general public license as published by (?:\S+ ){1,6}version 3",
        "gpl V3(?: 0)?",
        "gplv3",
        "gpl3",
    ],
    "lgpl-2.0": [
        "library general public license V2(?: 0)?",
        r"library general public license as published by (?:\S+ ){1,6}version 2",
        "lgpl V2(?: 0)?",
        "lgplv2",
    ],
    "lgpl-2.1": [
        "lesser general public license (?:lgpl )?V2(?: 1)?",
        r"lesser general public license as published by (?:\S+ ){1,6}version 2(?: 1)?",
        "lgpl V2 1",
        "lgplv2 1",
    ],
    "lgpl-3.0": [
        "lesser general public license (?:lgpl )?V3(?: 0)?",
        r"lesser general public license as published by (?:\S+ ){1,6}version 3",
        "lgpl V3(?: 0)?",
        "lgplv3",
    ],
    "lppl-1.3": ["latex project public license V1 3[abc]?", "lppl V1 3[abc]?"],
    "mit-0": ["mit no attribution", "spdx license identifier mit 0"],
    "mpl-1.0": ["mozilla public license V1 0", "mpl V1 0"],
    "mpl-1.1": ["mozilla public license V1 1", "mpl V1 1"],
    "mpl-2.0": ["mozilla public license V2(?: 0)?", "mpl V2 0", "mplv2"],
    "mulanpsl-2.0": ["mulan (?:psl|permissive software license) V2", "mulanpsl 2 0"],
    "odbl-1.0": ["open database license(?: V1 0)?", "odbl(?: V1 0)?"],
    "odc-by-1.0": ["open data commons attribution license", "odc by"],
    "ofl-1.1": ["sil open font license V1 1", "ofl V1 1"],
    "ogl-uk-3.0": ["open government license V3(?: 0)?", "ogl uk 3 0"],
    "osl-3.0": ["open software license V3(?: 0)?", "osl V3 0"],
    "pddl-1.0": ["public domain dedication and license", "pddl V1 0"],
    "php-3.01": ["php license V3 01", "php net license 3 01"],
    "polyform-noncommercial": ["polyform noncommercial"],
    "polyform-shield": ["polyform shield"],
    "sspl-1.0": ["server side public license", "sspl V1(?: 0)?"],
    "upl-1.0": ["universal permissive license", "upl 1 0"],
    "zpl-2.1": ["zope public license(?: V2 1)?", "zpl V2 1"],
}

# References to a license or license family by name only.
_NAME_PATTERNS = {
    "afl": ["academic free license"],
    "agpl": ["affero (?:general public license|gpl)", "agpl"],
    "apache": ["apache (?:software )?licensed?"],
    "artistic": ["artistic license", "same terms as perl itself"],
    "beerware": ["beerware", "beer ware license"],
    "bsd": ["bsd (?:style )?licensed?"],
    "cc-by": [
        "creative commons (?:attribution|by|namensnennung|atribución|reconocimiento)",
        "creativecommons org licenses by",
    ],
    "cddl": ["common development and distribution license", "cddl licensed?"],
    "cecill": ["cecill"],
    "epl": ["eclipse public license"],
    "eupl": ["european union public license", "eupl"],
    "gfdl": ["gnu (?:free documentation license|fdl)", "gfdl"],
    "gpl": [
        "gnu (?:general public license|public license|gpl)",
        "gpl licensed?",
        "gnu org licenses gpl",
        "license publique générale",
        "licencia pública general",
    ],
    "isc": ["isc licensed?", "spdx license identifier isc"],
    "lgpl": [
        "lesser (?:general public license|gpl)",
        "library general public license",
        "lgpl",
    ],
    "lppl": ["latex project public license"],
    "mit": [
        "mit (?:x11 |expat |style )?licensed?",
        "expat license",
        "spdx license identifier mit",
        "opensource org licenses? mit",
    ],
    "mpl": ["mozilla public license"],
    "ms-pl": ["microsoft public license", "spdx license identifier ms pl"],
    "ms-rl": ["microsoft reciprocal license", "spdx license identifier ms rl"],
    "ncsa": ["ncsa open source license", "spdx license identifier ncsa"],
    "ofl": ["sil open font license"],
    "ogl": ["open government license"],
    "openrail": ["openrail(?: m)?", "creativeml open ?rail", "responsible ai license"],
    "openssl": ["openssl license"],
    "postgresql": ["postgresql license"],
    "psf": ["python software foundation license", "psf license"],
    "public-domain": [
        "dedicated to the public domain",
        "released (?:in|into|to) the public domain",
        "placed in(?:to)? the public domain",
        "public domain (?:mark|dedication)",
        "creativecommons org publicdomain mark",
        "gemeinfrei",
    ],
    "qpl": ["q public license"],
    "ruby": ["ruby license"],
    "sleepycat": ["sleepycat (?:public )?license"],
    "unicode": ["unicode (?:inc )?license(?: agreement)?"],
    "unlicense": ["unlicense"],
    "vim": ["vim license"],
    "w3c": ["w3c (?:software|document) (?:and document )?(?:notice and )?license"],
    "wtfpl": ["wtfpl"],
    "x11": ["x11 license"],
    "zlib": ["zlib (?:libpng )?license", "spdx license identifier zlib"],
}

# Statements that restrict use or reserve rights.
_RESTRICTION_PATTERNS = {
    "no-ai-training": [
        r"may not be used (?:to train|for training) (?:\S+ ){0,2}(?:ai|artificial|machine)",
        "text and data mining (?:is prohibited|rights (?:are )?reserved)",
    ],
    "no-reproduction": [
        "part of this (?:publication|book|document|work|website) may be (?:reproduced|copied)",
        "may not be (?:published broadcast rewritten or redistributed|reproduced without)",
        r"unauthorized (?:copying|reproduction|distribution) (?:\S+ ){1,10}prohibited",
        "reproduction interdite",
        "nachdruck verboten",
        "prohibida (?:su|la) reproducción",
    ],
    "non-commercial": [
        "noncommercial use only",
        "non commercial (?:use|purposes) only",
    ],
    "proprietary": [
        "proprietary and confidential",
        "confidential and proprietary",
        "end user license agreement",
    ],
    "reserved": [
        "alle rechte vorbehalten",
        "alle rechten voorbehouden",
        "tous droits réservés",
        "todos los derechos reservados",
        "todos os direitos reservados",
        "tutti i diritti (?:sono )?riservati",
        "wszelkie prawa zastrzeżone",
        "alla rättigheter förbehållna",
    ],
}

# Hints that license terms apply, without identifying the license.
_HINT_PATTERNS = {
    "copyright": ["copyright (?:c |© )?(?:19|20)[0-9]{2}", "© (?:19|20)[0-9]{2}"],
    "creative-commons": ["creative commons", "some rights reserved"],
    "unknown-license": [
        r"spdx license identifier \S+",
        r"licensed under (?:the terms of )?(?:the |an? )?(?:gnu )?\S+",
    ],
}


def _build_signatures() -> tuple[Signature, ...]:
    """Build signatures for both spellings of every pattern, with priority increasing by tier."""
    tiers = (
        (_HINT_PATTERNS, 0.3),
        (_RESTRICTION_PATTERNS, 0.7),
        (_NAME_PATTERNS, 0.8),
        (_VERSION_PATTERNS, 0.95),
        (_LICENSE_TEXT_PATTERNS, 0.99),
    )
    signatures = (
        Signature(
            label, variant.replace("V", "(?:version |ver |v ?)?"), priority, confidence
        )
        for priority, (tier, confidence) in enumerate(tiers)
        for label, patterns in tier.items()
        for pattern in patterns
        for variant in (pattern, pattern.replace("license", "licence"))
    )
    return tuple(dict.fromkeys(signatures))


SIGNATURES = _build_signatures()

# Literal phrases whose occurrences are counted and labels kept, even inside a more specific match.
BASE_PHRASES = (
    Signature("cc-by", "cc by", priority=1, confidence=0.6),
    Signature("gpl", "general public license", priority=1, confidence=0.7),
    Signature("reserved", "all rights reserved", priority=1, confidence=0.7),
)
