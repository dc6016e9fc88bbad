"""License detection rules, in priority order.

Patterns match whole words of the normalised text, which is lowercased with each run of punctuation or whitespace
collapsed to one space; "GPL-2.0+" becomes "gpl 2 0 or later". Each entry is a (label, keywords, pattern) tuple.
The `|`-separated keywords act as a prefilter: a pattern only runs on texts where one occurs at the start of a word.
Labels are lowercase SPDX identifiers when the text identifies an exact license, and the license family otherwise.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule. Rules without a label match false positives and suppress overlapping matches."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    kind: str
    priority: int
    confidence: float


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(version |ver |v ?)?"
_SPDX_PREFIX = f"spdx {_LICENSE} identifier"
_GPL = f"general public {_LICENSE}"
_FSF = "(as published by the free software foundation )?(either )?"
_OR_LATER = (
    f"(of the {_LICENSE} )?or (at your option )?(any )?(later|newer|higher)( version)?"
)
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(s|atives|ative works)"
_CC_URL = "creativecommons org licenses"
_OSI_URL = "opensource org licenses?"

_NEGATIONS = [
    (
        None,
        "not licen|not rel|not dist|not cov",
        rf"not ({_LICENSE}d|released|distributed|covered) (under|by) (the )?\S+",
    ),
    (
        None,
        "no longer",
        rf"no longer ({_LICENSE}d|released|distributed|available) under (the )?\S+",
    ),
    (
        None,
        "not licen|not rel|not dist",
        rf"not ({_LICENSE}d|released|distributed) under the gnu (\S+ )?{_GPL}",
    ),
    (None, "public domain", "(not|never) (yet )?(in|into|part of) the public domain"),
    (None, "public domain", "public domain (names?|registr(y|ar|ation))"),
    (None, "cc by", "cc by (e ?mail|default|mistake|accident)"),
    (None, "compatible|incompatible", "(gpl|lgpl|agpl) (in)?compatible"),
    (
        None,
        "compatible|incompatible",
        "(in)?compatible with the (gnu )?(gpl|lgpl|agpl)",
    ),
]

_SPDX_TAGS = [
    ("0bsd", "spdx", f"{_SPDX_PREFIX} 0bsd"),
    ("agpl-3.0-only", "spdx", f"{_SPDX_PREFIX} agpl 3 0( only)?"),
    ("agpl-3.0-or-later", "spdx", f"{_SPDX_PREFIX} agpl 3 0 or later"),
    ("apache-1.1", "spdx", f"{_SPDX_PREFIX} apache 1 1"),
    ("apache-2.0", "spdx", f"{_SPDX_PREFIX} apache 2 0"),
    ("artistic-2.0", "spdx", f"{_SPDX_PREFIX} artistic 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX_PREFIX} bsd 2 clause"),
    ("bsd-2-clause-patent", "spdx", f"{_SPDX_PREFIX} bsd 2 clause patent"),
    ("bsd-3-clause", "spdx", f"{_SPDX_PREFIX} bsd 3 clause"),
    ("bsd-3-clause-clear", "spdx", f"{_SPDX_PREFIX} bsd 3 clause clear"),
    ("bsd-4-clause", "spdx", f"{_SPDX_PREFIX} bsd 4 clause"),
    ("bsl-1.0", "spdx", f"{_SPDX_PREFIX} bsl 1 0"),
    ("busl-1.1", "spdx", f"{_SPDX_PREFIX} busl 1 1"),
    ("cc0-1.0", "spdx", f"{_SPDX_PREFIX} cc0 1 0"),
    ("cddl-1.0", "spdx", f"{_SPDX_PREFIX} cddl 1 0"),
    ("epl-1.0", "spdx", f"{_SPDX_PREFIX} epl 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX_PREFIX} epl 2 0"),
    ("eupl-1.2", "spdx", f"{_SPDX_PREFIX} eupl 1 2"),
    ("gpl-2.0-only", "spdx", f"{_SPDX_PREFIX} gpl 2 0 only"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX_PREFIX} gpl 2 0 or later"),
    ("gpl-3.0-only", "spdx", f"{_SPDX_PREFIX} gpl 3 0 only"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX_PREFIX} gpl 3 0 or later"),
    ("isc", "spdx", f"{_SPDX_PREFIX} isc"),
    ("lgpl-2.1-only", "spdx", f"{_SPDX_PREFIX} lgpl 2 1 only"),
    ("lgpl-2.1-or-later", "spdx", f"{_SPDX_PREFIX} lgpl 2 1 or later"),
    ("lgpl-3.0-only", "spdx", f"{_SPDX_PREFIX} lgpl 3 0 only"),
    ("lgpl-3.0-or-later", "spdx", f"{_SPDX_PREFIX} lgpl 3 0 or later"),
    ("mit", "spdx", f"{_SPDX_PREFIX} mit"),
    ("mit-0", "spdx", f"{_SPDX_PREFIX} mit 0"),
    ("mpl-2.0", "spdx", f"{_SPDX_PREFIX} mpl 2 0"),
    ("ncsa", "spdx", f"{_SPDX_PREFIX} ncsa"),
    ("ofl-1.1", "spdx", f"{_SPDX_PREFIX} ofl 1 1"),
    ("postgresql", "spdx", f"{_SPDX_PREFIX} postgresql"),
    ("unlicense", "spdx", f"{_SPDX_PREFIX} unlicense"),
    ("upl-1.0", "spdx", f"{_SPDX_PREFIX} upl 1 0"),
    ("zlib", "spdx", f"{_SPDX_PREFIX} zlib"),
]

_LICENSE_TEXTS = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial portions",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "ofl-1.1",
        "font software",
        "free of charge to any person obtaining a copy of the font software",
    ),
    (
        "unicode",
        "unicode data",
        "free of charge to any person obtaining a copy of the unicode data files",
    ),
    (
        "isc",
        "without fee",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    (
        "0bsd",
        "without fee",
        "for any purpose with or without fee is hereby granted the software is provided as is",
    ),
    (
        "hpnd",
        "without fee",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "without fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "contributors may (not )?be used to endorse or promote products derived from this",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software must",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "apache-2.0",
        "apache",
        f"{_LICENSE}d to the apache software foundation (asf )?under one or more contributor {_LICENSE}",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla public {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "free software foundation gives unlimited permission to copy (and or )?distribute",
    ),
    (
        "gfdl",
        "invariant",
        "with no invariant sections (with )?no front cover texts and (with )?no back cover texts",
    ),
    ("json", "good not evil", "the software shall be used for good not evil"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("artistic-1.0-perl", "perl itself", "under the same terms as perl itself"),
    ("ruby", "ruby itself", f"under the same (terms|{_LICENSE}) as ruby itself"),
    (
        "proprietary",
        "unauthori",
        "unauthori[sz]ed (copying|use|reproduction|distribution) of this (file|software)",
    ),
    (
        "proprietary",
        "no part of",
        "no part of this (book|publication|document|work) may be (reproduced|copied)",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "us-government-work",
        "government",
        "is a work of the (u s|us|united states) (federal )?government",
    ),
]

_LICENSE_URLS = [
    ("apache-1.1", "apache org", "apache org licenses license 1 1"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("agpl-3.0", "gnu org", "gnu org licenses agpl( 3 0)?"),
    ("gfdl", "gnu org", "gnu org (licenses|copyleft) fdl"),
    ("gpl", "gnu org", "gnu org (licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu org", "gnu org licenses (old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu org", "gnu org (licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "gnu org", "gnu org licenses (old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu org", "gnu org licenses lgpl 3 0"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc-by-3.0", "creativecommons", f"{_CC_URL} by 3 0"),
    ("cc-by-4.0", "creativecommons", f"{_CC_URL} by 4 0"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by-sa-3.0", "creativecommons", f"{_CC_URL} by sa 3 0"),
    ("cc-by-sa-4.0", "creativecommons", f"{_CC_URL} by sa 4 0"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-nd-4.0", "creativecommons", f"{_CC_URL} by nd 4 0"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nc-4.0", "creativecommons", f"{_CC_URL} by nc 4 0"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc-sa-4.0", "creativecommons", f"{_CC_URL} by nc sa 4 0"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by (nc nd|nd nc)"),
    ("cc-by-nc-nd-4.0", "creativecommons", f"{_CC_URL} by nc nd 4 0"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero( 1 0)?"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark( 1 0)?"),
    ("mit", "opensource org", f"{_OSI_URL} mit( license)?"),
    ("mit", "mit license org", "mit license org"),
    ("isc", "opensource org", f"{_OSI_URL} isc( license)?"),
    ("bsd-2-clause", "opensource org", f"{_OSI_URL} bsd (2 clause|license)"),
    ("bsd-3-clause", "opensource org", f"{_OSI_URL} bsd 3 clause"),
    ("artistic-2.0", "perlfoundation", "perlfoundation org artistic license (2 0|20)"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("epl-1.0", "eclipse org", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org", "eclipse org legal epl (2 0|v20)"),
    ("mpl-1.1", "mozilla org", "mozilla org mpl (mpl )?1 1"),
    ("mpl-2.0", "mozilla org", "mozilla org (en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl", "sil org|openfontlicense", "scripts sil org ofl|openfontlicense org"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("php-3.01", "php net", "php net license 3 01"),
    ("lppl", "latex project", "latex project org lppl"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
]

_GNU_NAMES = [
    ("gpl", "general public", f"gnu {_GPL}"),
    ("gpl", "gnu public", f"gnu public {_LICENSE}"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?"),
    ("gpl-1.0", "general public", f"(gnu )?{_GPL} {_FSF}{_VERSION_PREFIX}1( 0)?"),
    (
        "gpl-2.0",
        "general public",
        f"(gnu )?{_GPL} (gpl )?{_FSF}{_VERSION_PREFIX}2( 0)?",
    ),
    ("gpl-2.0", "general public", f"version 2( 0)? of the (gnu )?{_GPL}"),
    ("gpl-2.0", "gpl", f"(gnu )?gpl ?{_VERSION_PREFIX}2( 0)?"),
    (
        "gpl-2.0-or-later",
        "general public",
        f"(gnu )?{_GPL} (gpl )?{_FSF}{_VERSION_PREFIX}2( 0)? {_OR_LATER}",
    ),
    ("gpl-2.0-or-later", "gpl", f"(gnu )?gpl ?{_VERSION_PREFIX}2( 0)? {_OR_LATER}"),
    (
        "gpl-3.0",
        "general public",
        f"(gnu )?{_GPL} (gpl )?{_FSF}{_VERSION_PREFIX}3( 0)?",
    ),
    ("gpl-3.0", "general public", f"version 3( 0)? of the (gnu )?{_GPL}"),
    ("gpl-3.0", "gpl", f"(gnu )?gpl ?{_VERSION_PREFIX}3( 0)?"),
    (
        "gpl-3.0-or-later",
        "general public",
        f"(gnu )?{_GPL} (gpl )?{_FSF}{_VERSION_PREFIX}3( 0)? {_OR_LATER}",
    ),
    ("gpl-3.0-or-later", "gpl", f"(gnu )?gpl ?{_VERSION_PREFIX}3( 0)? {_OR_LATER}"),
    ("lgpl", "general public", f"(gnu )?(lesser|library) {_GPL}"),
    ("lgpl", "lgpl|lesser gpl", f"gnu lgpl|lgpl {_LICENSE}d?|(gnu )?lesser gpl"),
    (
        "lgpl-2.0",
        "general public",
        f"(gnu )?(lesser|library) {_GPL} {_FSF}{_VERSION_PREFIX}2( 0)?",
    ),
    ("lgpl-2.0", "lgpl", f"(gnu )?lgpl ?{_VERSION_PREFIX}2( 0)?"),
    (
        "lgpl-2.0-or-later",
        "general public",
        f"(gnu )?(lesser|library) {_GPL} {_FSF}{_VERSION_PREFIX}2( 0)? {_OR_LATER}",
    ),
    (
        "lgpl-2.1",
        "general public",
        f"(gnu )?(lesser|library) {_GPL} (lgpl )?{_FSF}{_VERSION_PREFIX}2 1",
    ),
    ("lgpl-2.1", "general public", f"version 2 1 of the (gnu )?lesser {_GPL}"),
    ("lgpl-2.1", "lgpl", f"(gnu )?lgpl ?{_VERSION_PREFIX}2 1"),
    (
        "lgpl-2.1-or-later",
        "general public",
        f"(gnu )?(lesser|library) {_GPL} {_FSF}{_VERSION_PREFIX}2 1 {_OR_LATER}",
    ),
    ("lgpl-2.1-or-later", "lgpl", f"(gnu )?lgpl ?{_VERSION_PREFIX}2 1 {_OR_LATER}"),
    (
        "lgpl-3.0",
        "general public",
        f"(gnu )?lesser {_GPL} (lgpl )?{_FSF}{_VERSION_PREFIX}3( 0)?",
    ),
    ("lgpl-3.0", "general public", f"version 3( 0)? of the (gnu )?lesser {_GPL}"),
    ("lgpl-3.0", "lgpl", f"(gnu )?lgpl ?{_VERSION_PREFIX}3( 0)?"),
    (
        "lgpl-3.0-or-later",
        "general public",
        f"(gnu )?lesser {_GPL} {_FSF}{_VERSION_PREFIX}3( 0)? {_OR_LATER}",
    ),
    ("lgpl-3.0-or-later", "lgpl", f"(gnu )?lgpl ?{_VERSION_PREFIX}3( 0)? {_OR_LATER}"),
    ("agpl", "affero", f"(gnu )?affero (gnu )?({_GPL}|gpl)"),
    ("agpl", "agpl", f"gnu agpl|agpl {_LICENSE}d?"),
    ("agpl-1.0", "affero", f"affero {_GPL} {_VERSION_PREFIX}1( 0)?"),
    (
        "agpl-3.0",
        "affero",
        f"(gnu )?affero ({_GPL}|gpl) (agpl )?{_FSF}{_VERSION_PREFIX}3( 0)?",
    ),
    ("agpl-3.0", "agpl", f"(gnu )?agpl ?{_VERSION_PREFIX}3( 0)?"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"(gnu )?affero ({_GPL}|gpl) {_FSF}{_VERSION_PREFIX}3( 0)? {_OR_LATER}",
    ),
    ("agpl-3.0-or-later", "agpl", f"(gnu )?agpl ?{_VERSION_PREFIX}3( 0)? {_OR_LATER}"),
    (
        "gfdl",
        "free documentation|gnu fdl",
        f"(gnu )?free documentation {_LICENSE}|gnu fdl",
    ),
    (
        "gfdl-1.1",
        "free documentation|gfdl",
        f"((gnu )?free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 1",
    ),
    (
        "gfdl-1.2",
        "free documentation|gfdl",
        f"((gnu )?free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "free documentation|gfdl",
        f"((gnu )?free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc runtime", "gcc runtime library exception"),
    ("linux-syscall-note", "syscall", "linux syscall note"),
]

_CONTENT_NAMES = [
    ("cc-by", "creative commons", _CC),
    (
        "cc-by-2.0",
        "creative commons|cc by",
        f"({_CC}( {_LICENSE})?|cc by) {_VERSION_PREFIX}2 0",
    ),
    (
        "cc-by-2.5",
        "creative commons|cc by",
        f"({_CC}( {_LICENSE})?|cc by) {_VERSION_PREFIX}2 5",
    ),
    (
        "cc-by-3.0",
        "creative commons|cc by",
        f"({_CC}( {_LICENSE})?|cc by) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-4.0",
        "creative commons|cc by",
        f"({_CC}( {_LICENSE})?|cc by) {_VERSION_PREFIX}4 0",
    ),
    ("cc-by-sa", "creative commons|cc by", f"{_CC} {_SA}|cc by sa"),
    (
        "cc-by-sa-2.0",
        "creative commons|cc by",
        f"({_CC} {_SA}( {_LICENSE})?|cc by sa) {_VERSION_PREFIX}2 0",
    ),
    (
        "cc-by-sa-2.5",
        "creative commons|cc by",
        f"({_CC} {_SA}( {_LICENSE})?|cc by sa) {_VERSION_PREFIX}2 5",
    ),
    (
        "cc-by-sa-3.0",
        "creative commons|cc by",
        f"({_CC} {_SA}( {_LICENSE})?|cc by sa) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-sa-4.0",
        "creative commons|cc by",
        f"({_CC} {_SA}( {_LICENSE})?|cc by sa) {_VERSION_PREFIX}4 0",
    ),
    ("cc-by-nd", "creative commons|cc by", f"{_CC} {_ND}|cc by nd"),
    (
        "cc-by-nd-3.0",
        "creative commons|cc by",
        f"({_CC} {_ND}|cc by nd) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nd-4.0",
        "creative commons|cc by",
        f"({_CC} {_ND}|cc by nd) {_VERSION_PREFIX}4 0",
    ),
    ("cc-by-nc", "creative commons|cc by", f"{_CC} {_NC}|cc by nc"),
    (
        "cc-by-nc-2.0",
        "creative commons|cc by",
        f"({_CC} {_NC}|cc by nc) {_VERSION_PREFIX}2 0",
    ),
    (
        "cc-by-nc-3.0",
        "creative commons|cc by",
        f"({_CC} {_NC}|cc by nc) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc-4.0",
        "creative commons|cc by",
        f"({_CC} {_NC}|cc by nc) {_VERSION_PREFIX}4 0",
    ),
    ("cc-by-nc-sa", "creative commons|cc by", f"{_CC} {_NC} {_SA}|cc by nc sa"),
    (
        "cc-by-nc-sa-2.0",
        "creative commons|cc by",
        f"({_CC} {_NC} {_SA}|cc by nc sa) {_VERSION_PREFIX}2 0",
    ),
    (
        "cc-by-nc-sa-3.0",
        "creative commons|cc by",
        f"({_CC} {_NC} {_SA}|cc by nc sa) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc-sa-4.0",
        "creative commons|cc by",
        f"({_CC} {_NC} {_SA}|cc by nc sa) {_VERSION_PREFIX}4 0",
    ),
    ("cc-by-nc-nd", "creative commons|cc by", f"{_CC} {_NC} {_ND}|cc by nc nd"),
    (
        "cc-by-nc-nd-2.0",
        "creative commons|cc by",
        f"({_CC} {_NC} {_ND}|cc by nc nd) {_VERSION_PREFIX}2 0",
    ),
    (
        "cc-by-nc-nd-3.0",
        "creative commons|cc by",
        f"({_CC} {_NC} {_ND}|cc by nc nd) {_VERSION_PREFIX}3 0",
    ),
    (
        "cc-by-nc-nd-4.0",
        "creative commons|cc by",
        f"({_CC} {_NC} {_ND}|cc by nc nd) {_VERSION_PREFIX}4 0",
    ),
    (
        "cc-by",
        "creative commons",
        "creative commons (namensnennung|paternité|atribución|reconocimiento|attribuzione)",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "(creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "(creative commons )?namensnennung (nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        "(creative commons )?namensnennung keine ?bearbeitung(en)?",
    ),
    (
        "cc-by-sa",
        "partage dans",
        "(creative commons )?(attribution|paternité) partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(creative commons )?(attribution|paternité) pas d utilisation commerciale",
    ),
    (
        "cc-by-nd",
        "pas de modification",
        "(creative commons )?(attribution|paternité) pas de modification",
    ),
    (
        "cc-by-sa",
        "compartir",
        "(creative commons )?(atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "atribución|reconocimiento",
        "(creative commons )?(atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-nd",
        "atribución|reconocimiento",
        "(creative commons )?(atribución|reconocimiento) sin ?derivadas",
    ),
    (
        "cc0-1.0",
        "cc0|cc zero|creative commons",
        "cc0 1 0|cc zero|creative commons (zero|cc0)",
    ),
    ("cc-pdm-1.0", "public domain", "public domain mark"),
    (
        "public-domain",
        "public domain",
        "(released|placed|dedicated|put) (in|into|to) the public domain",
    ),
    ("odbl-1.0", "open database", f"open database {_LICENSE}"),
    (
        "odc-by-1.0",
        "open data commons|odc by",
        f"open data commons attribution {_LICENSE}|odc by",
    ),
    ("pddl-1.0", "public domain", f"public domain dedication (and )?{_LICENSE}"),
    (
        "cdla-permissive",
        "community data|cdla",
        f"(community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "community data|cdla",
        f"(community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("ogl-uk", "open government", f"open government {_LICENSE}"),
    (
        "ogl-uk-3.0",
        "open government",
        f"open government {_LICENSE} {_VERSION_PREFIX}3( 0)?",
    ),
    ("ogl-canada", "open government", f"open government {_LICENSE} canada"),
    ("etalab", "licence ouverte", "licence ouverte"),
    ("dl-de-by", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero", "datenlizenz", "datenlizenz deutschland zero"),
    ("nlod", "norwegian", f"norwegian {_LICENSE} for open government data"),
    ("lal", "art libre|free art", f"licence art libre|free art {_LICENSE}"),
    ("opubl-1.0", "open publication", f"open publication {_LICENSE}"),
    ("open-game", "open gam", f"open gam(e|ing) {_LICENSE}"),
    ("ofl", "open font", f"(sil )?open font {_LICENSE}"),
    (
        "ofl-1.1",
        "open font|ofl 1|ofl v",
        f"((sil )?open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1",
    ),
]

_SOFTWARE_NAMES = [
    ("apache", "apache", f"apache (software )?{_LICENSE}"),
    ("apache-1.0", "apache", f"apache (software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-2.0", "apache", f"apache (software )?{_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    (
        "apache-2.0",
        "apache",
        f"apache ?{_VERSION_PREFIX}2( 0)? {_LICENSE}d?|(under|or|{_LICENSE}) (the )?apache ?{_VERSION_PREFIX}2( 0)?",
    ),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    (
        "mit",
        "mit licen|mit style|mit x11|expat licen",
        f"(mit|mit style|mit x11|expat) {_LICENSE}d?",
    ),
    (
        "mit",
        "licen|released|distributed",
        f"({_LICENSE}d|released|distributed) under (the )?(terms of the )?mit|{_LICENSE} mit",
    ),
    ("mit-0", "mit no", "mit no attribution"),
    ("x11", "x11 licen|x consortium", f"(x11|x consortium) {_LICENSE}"),
    ("isc", "isc licen", f"isc {_LICENSE}d?"),
    ("bsd", "bsd", f"bsd (style |like )?{_LICENSE}d?"),
    ("0bsd", "zero clause", f"(bsd zero clause|zero clause bsd)( {_LICENSE})?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(bsd (2|two) clause|(2|two) clause bsd|simplified bsd)( {_LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(bsd (3|three) clause|(3|three) clause bsd)( {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}|bsd 3 clause clear"),
    (
        "bsd-4-clause",
        "bsd",
        f"(bsd (4|four) clause|(4|four) clause bsd)( {_LICENSE})?|original bsd {_LICENSE}",
    ),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    (
        "mpl-1.0",
        "mozilla|mpl",
        f"(mozilla public {_LICENSE} |mpl ?){_VERSION_PREFIX}1 0",
    ),
    (
        "mpl-1.1",
        "mozilla|mpl",
        f"(mozilla public {_LICENSE} |mpl ?){_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla|mpl",
        f"(mozilla public {_LICENSE} |mpl ?){_VERSION_PREFIX}2( 0)?",
    ),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    (
        "epl-1.0",
        "eclipse|epl",
        f"(eclipse public {_LICENSE} |epl ?){_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse|epl",
        f"(eclipse public {_LICENSE} |epl ?){_VERSION_PREFIX}2 0",
    ),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl-1.0", "common public", f"common public {_LICENSE}"),
    ("cpal-1.0", "common public", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", "ibm public", f"ibm public {_LICENSE}"),
    ("cddl", "common development", f"common development and distribution {_LICENSE}"),
    (
        "cddl-1.0",
        "common development|cddl",
        f"(common development and distribution {_LICENSE}( cddl)?|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "common development|cddl",
        f"(common development and distribution {_LICENSE}( cddl)?|cddl) {_VERSION_PREFIX}1 1",
    ),
    ("eupl", "european union", f"european union public {_LICENSE}"),
    (
        "eupl-1.1",
        "european union|eupl",
        f"(european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "european union|eupl",
        f"(european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    ("cecill", "cecill", f"cecill (free software )?{_LICENSE}|licence cecill"),
    ("cecill-2.1", "cecill", f"(licence )?cecill {_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "(licence )?cecill b"),
    ("cecill-c", "cecill", "(licence )?cecill c"),
    ("artistic", "artistic", f"(under the|terms of the|perl) artistic {_LICENSE}"),
    (
        "artistic-1.0",
        "artistic",
        f"((under the|terms of the|perl) )?artistic {_LICENSE} {_VERSION_PREFIX}1 0",
    ),
    (
        "artistic-2.0",
        "artistic",
        f"((under the|terms of the|perl) )?artistic {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("afl", "academic free", f"academic free {_LICENSE}"),
    (
        "afl-3.0",
        "academic free",
        f"academic free {_LICENSE} (afl )?{_VERSION_PREFIX}3 0",
    ),
    ("osl", "open software", f"open software {_LICENSE}"),
    (
        "osl-3.0",
        "open software",
        f"open software {_LICENSE} (osl )?{_VERSION_PREFIX}3 0",
    ),
    (
        "ecl-2.0",
        "educational community",
        f"educational community {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("apsl", "apple public", f"apple public source {_LICENSE}"),
    ("ms-pl", "microsoft p|ms pl", f"microsoft (public|permissive) {_LICENSE}|ms pl"),
    ("ms-rl", "microsoft reciprocal|ms rl", f"microsoft reciprocal {_LICENSE}|ms rl"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("curl", "curl licen", f"curl {_LICENSE}"),
    ("openssl", "openssl|ssleay", f"(openssl|ssleay) {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    (
        "psf-2.0",
        "python software|psf licen",
        f"(python software foundation|psf) {_LICENSE}",
    ),
    ("php", "php licen", f"php {_LICENSE}"),
    (
        "php-3.01",
        "php licen",
        f"php {_LICENSE} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE}",
    ),
    ("ruby", "ruby licen", f"ruby {_LICENSE}"),
    ("vim", "vim licen", f"vim {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("qpl-1.0", "q public", f"q public {_LICENSE}"),
    ("ncsa", "ncsa", f"(university of illinois )?ncsa (open source )?{_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (software (and document )?|document )(notice and )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (inc )?{_LICENSE}"),
    ("icu", "icu licen", f"icu {_LICENSE}"),
    ("ftl", "freetype", f"freetype (project )?{_LICENSE}"),
    ("ijg", "jpeg group", f"independent jpeg group {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat {_LICENSE}"),
    ("lppl", "latex project", f"latex project public {_LICENSE}"),
    (
        "lppl-1.3c",
        "latex project|lppl",
        f"(latex project public {_LICENSE}|lppl) (either )?{_VERSION_PREFIX}1 3c",
    ),
    ("upl-1.0", "universal permissive", f"universal permissive {_LICENSE}"),
    ("blueoak-1.0.0", "blue oak", f"blue oak model {_LICENSE}"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (permissive software {_LICENSE}|psl) {_VERSION_PREFIX}2",
    ),
    ("nasa-1.3", "nasa open", "nasa open source agreement"),
    ("unlicense", "unlicense", "the unlicense"),
    ("beerware", "beer", f"beer ?ware {_LICENSE}"),
    (
        "sspl-1.0",
        "server side|sspl",
        f"server side public {_LICENSE}|sspl ?{_VERSION_PREFIX}1( 0)?",
    ),
    ("busl-1.1", "business source|busl", f"business source {_LICENSE}|busl 1 1"),
    ("elastic", "elastic licen", f"elastic {_LICENSE}"),
    ("elastic-2.0", "elastic licen", f"elastic {_LICENSE} {_VERSION_PREFIX}2( 0)?"),
    ("fsl", "functional source", f"functional source {_LICENSE}"),
    ("commons-clause", "commons clause", "commons clause"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    (
        "openrail",
        "openrail|open rail",
        f"open ?rail( m)? {_LICENSE}|(creativeml|bigscience|bigcode) open ?rail",
    ),
    ("eula", "end user", f"end user {_LICENSE} agreement"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "non-commercial",
        "non commercial|noncommercial",
        f"for (personal (and )?)?{_NC} (use|purposes) only",
    ),
    (
        "research-only",
        "research|academic",
        "for (academic|research) (use|purposes) only",
    ),
]

# These phrases are always reported, regardless of how the rules above classify them.
_BASE_PHRASES = [
    ("cc-by", "cc by", "cc by"),
    ("gpl", "general public", "general public license"),
    ("reserved", "all rights", "all rights reserved"),
]

_MENTIONS = [
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "tous droits", "tous droits r[ée]serv[ée]s"),
    ("reserved", "derechos", "todos los derechos reservados"),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "diritti", "tutti i diritti (sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("copyright", "copyright|©", r"(copyright (c |© )?|© ?)(19|20)[0-9][0-9]"),
    (
        "creative-commons",
        "creative commons|some rights",
        f"creative commons {_LICENSE}|some rights reserved",
    ),
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("cc0-1.0", "cc0", "cc0"),
    ("odbl-1.0", "odbl", "odbl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    (
        "public-domain",
        "public domain|gemeinfrei|domaine public",
        "in the public domain|gemeinfrei|domaine public",
    ),
]

# Each entry is (kind, priority, confidence, signatures).
_RULE_KINDS = [
    ("denial", 6, 0.0, _NEGATIONS),
    ("tag", 5, 1.0, _SPDX_TAGS),
    ("wording", 4, 0.95, _LICENSE_TEXTS),
    ("address", 3, 0.9, _LICENSE_URLS),
    ("name", 2, 0.8, _GNU_NAMES + _CONTENT_NAMES + _SOFTWARE_NAMES),
    ("base", 1, 0.6, _BASE_PHRASES),
    ("mention", 1, 0.4, _MENTIONS),
]

RULES = tuple(
    Rule(label, tuple(keywords.split("|")), pattern, kind, priority, confidence)
    for kind, priority, confidence, signatures in _RULE_KINDS
    for label, keywords, pattern in signatures
)
