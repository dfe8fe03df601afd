"""Signatures of licenses and rights notices, in descending order of confidence.

Each line is a label and a regular expression over lower-cased words joined by single spaces, so
"GPL-2.0" is normalised to ``gpl 2 0``. Patterns match whole words only. The part in angle brackets
is the prefilter keyword: a literal that every match contains. If it is absent, the rule is skipped.
"""

import re
from dataclasses import dataclass

# Regex fragments shared by many signatures, keyed by macro name.
_PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "VERSION": "(?:version |ver |v ?)?",
    "LATER": "(?: of the licen[sc]e)? or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "BY_FSF": "(?: as published by the free software foundation)?(?: either)?",
    "NONCOMMERCIAL": "non ?commercial",
    "NO_DERIVATIVES": "no ?deriv(?:s|atives|ative works)",
    "SHARE_ALIKE": "share ?alike",
    "SPDX": "<spdx license identifier>",
}

# Machine-readable SPDX tags and license URLs.
_SPDX_TAG_RULES = """
0bsd              SPDX 0bsd
afl-3             SPDX afl 3 0
agpl-3-or-later   SPDX agpl 3 0 or later
agpl-3            SPDX agpl 3 0(?: only)?
apache-1.1        SPDX apache 1 1
apache-2          SPDX apache 2 0
artistic-2        SPDX artistic 2 0
bsd-2-clause      SPDX bsd 2 clause
bsd-3-clause      SPDX bsd 3 clause
bsd-4-clause      SPDX bsd 4 clause
bsl-1             SPDX bsl 1 0
busl-1.1          SPDX busl 1 1
cc0               SPDX cc0 1 0
cddl              SPDX cddl 1 [01]
epl-1             SPDX epl 1 0
epl-2             SPDX epl 2 0
eupl              SPDX eupl 1 [012]
gpl-2-or-later    SPDX gpl 2 0 or later
gpl-2             SPDX gpl 2 0(?: only)?
gpl-3-or-later    SPDX gpl 3 0 or later
gpl-3             SPDX gpl 3 0(?: only)?
isc               SPDX isc
lgpl-2.1-or-later SPDX lgpl 2 1 or later
lgpl-2.1          SPDX lgpl 2 1(?: only)?
lgpl-3-or-later   SPDX lgpl 3 0 or later
lgpl-3            SPDX lgpl 3 0(?: only)?
mit-0             SPDX mit 0
mit               SPDX mit
mpl-2             SPDX mpl 2 0
ms-pl             SPDX ms pl
ofl               SPDX ofl 1 [01]
unlicense         SPDX unlicense
zlib              SPDX zlib
apache-2          <apache org licenses> license 2 0
agpl-3            <gnu org licenses> agpl(?: 3 0)?
gfdl              <gnu org licenses> fdl
gpl-2             <gnu org licenses> (?:old licenses )?gpl 2 0
gpl-3             <gnu org licenses> gpl 3 0
lgpl-2.1          <gnu org licenses> (?:old licenses )?lgpl 2 1
lgpl-3            <gnu org licenses> lgpl 3 0
bsd-2-clause      <opensource org license>s? bsd 2 clause
bsd-3-clause      <opensource org license>s? bsd 3 clause
isc               <opensource org license>s? isc
mit               <opensource org license>s? mit
bsl-1             <boost org license> 1 0
cc-by-nc-nd       <creativecommons org> licenses by nc nd
cc-by-nc-sa       <creativecommons org> licenses by nc sa
cc-by-nc          <creativecommons org> licenses by nc
cc-by-nd          <creativecommons org> licenses by nd
cc-by-sa          <creativecommons org> licenses by sa
cc-by             <creativecommons org> licenses by
cc0               <creativecommons org> publicdomain zero
public-domain     <creativecommons org> publicdomain mark
epl-1             <eclipse org legal> epl v10
epl-2             <eclipse org legal> epl (?:2 0|v20)
mpl-2             <mozilla org mpl> 2 0
odbl              <opendatacommons org> licenses odbl
odc-by            <opendatacommons org> licenses by
pddl              <opendatacommons org> licenses pddl
ofl               <scripts sil org> ofl
ogl-uk            <nationalarchives gov uk> doc open government licence
unlicense         <unlicense org>
"""

# Sentences from the licenses themselves and from the notices that they prescribe.
_LICENSE_TEXT_RULES = """
mit               <permission is hereby granted> free of charge to any person obtaining a copy of this software
ofl               <permission is hereby granted> free of charge to any person obtaining a copy of the font software
bsl-1             <permission is hereby granted> free of charge to any person or organization obtaining a copy
unicode           <permission is hereby granted> free of charge to any person obtaining a copy of (?:the unicode )?data files
isc               for any purpose <with or without fee> is hereby granted provided that
0bsd              for any purpose <with or without fee> is hereby granted the software is provided
postgresql        for any purpose without fee and <without a written agreement> is hereby granted
hpnd              its documentation <for any purpose and without fee> is hereby granted
bsd               <redistribution and use in source> and binary forms with or without modification
bsd-3-clause      neither the name of (?:[^ ]+ ){1,12}may be used to <endorse or promote> products
bsd-4-clause      <all advertising materials> mentioning features or use of this software
apache-2          <terms and conditions for use reproduction> and distribution
apache-2          licensed to the <apache software foundation> asf under one or more contributor
apache-1.1        the <end user documentation included> with the redistribution if any must include
zlib              the <origin of this software> must not be misrepresented
unlicense         this is <free and unencumbered> software released into the public domain
mpl-2             this <source code form is subject> to the terms of the mozilla public LICENSE v 2 0
mpl-1.1           the <contents of this file are subject> to the mozilla public LICENSE version 1 1
cddl              the <contents of this file are subject> to the terms of the common development
epl-1             the <accompanying materials> are made available under the terms of the eclipse public LICENSE v1 0
epl-2             the <accompanying materials> are made available under the terms of the eclipse public LICENSE VERSION2 0
gpl-3             the gnu general public LICENSE is a <free copyleft> LICENSE for software
agpl-3            the gnu affero general public LICENSE is a <free copyleft> LICENSE for software
gpl-2             the licenses for most software are <designed to take away> your freedom to share and change it
lgpl-3            this version of the gnu lesser general public LICENSE <incorporates the terms>
gfdl              permission is granted to copy distribute and or <modify this document> under the terms of the gnu
fsfap             are permitted in any medium <without royalty provided> the copyright notice
cc0               has <waived all copyright> and related or neighbou?ring rights
cc0               the person who <associated a work with this deed> has dedicated the work
artistic-1        the intent of this document is to state the conditions under which a <package may be copied>
artistic-2        this LICENSE establishes the terms under which a given <free software package> may be copied
psf-2             this LICENSE agreement is between the <python software foundation>
openssl           this product includes software developed by the <openssl project>
php               this product <includes php software> freely available from
json              the software shall be used for <good not evil>
beerware          you can <buy me a beer> in return
ms-pl             this LICENSE <governs use of the accompanying> software
vim               there are no restrictions on distributing <unmodified copies of vim>
sqlite-blessing   the author <disclaims copyright> to this source code in place of a legal notice
busl-1.1          effective on the <change date or the fourth> anniversary
elastic-2         you may not provide the software to third parties as a <hosted or managed service>
commons-clause    the LICENSE does not grant to you the <right to sell the software>
ogl-uk            contains <public sector information> licensed under the open government licence
proprietary       no part of this (?:publication|book|work|document|site) <may be reproduced>
proprietary       unauthori[sz]ed (?:copying|reproduction|distribution) (?:[^ ]+ ){0,8}is <strictly prohibited>
proprietary       may not be published broadcast <rewritten or redistributed>
"""

# Names of a particular license or version.
_LICENSE_NAME_RULES = """
mit-0             <mit no attribution>(?: LICENSE)?
mit               (?:the|an?|under) <mit licen>[sc]e
mit               <mit x11> LICENSE
mit               <expat licen>[sc]e
mit               unter der <mit lizenz>
mit               sous (?:la )?<licence mit>
mit               bajo (?:la )?<licencia mit>
x11               <x11 licen>[sc]e
apache-2          <apache> (?:software |public )?LICENSE VERSION2(?: 0)?
apache-2          <apache> VERSION2(?: 0)? (?:LICENSEd?|lizenz)
apache-2          licen(?:[sc]e|[sc]ed under|cia) <apache> VERSION2(?: 0)?
apache-1.1        <apache> (?:software )?LICENSE VERSION1 1
0bsd              (?:zero|0) <clause bsd>(?: LICENSE)?
0bsd              <bsd zero clause>(?: LICENSE)?
bsd-2-clause      (?:2|two) <clause bsd>(?: LICENSE)?
bsd-2-clause      <bsd 2 clause>(?: LICENSE)?
bsd-2-clause      (?:simplified |free)<bsd licen>[sc]e
bsd-3-clause      (?:3|three) <clause bsd>(?: LICENSE)?
bsd-3-clause      <bsd 3 clause>(?: LICENSE)?
bsd-3-clause      (?:new|modified|revised) <bsd licen>[sc]e
bsd-4-clause      (?:4|four) <clause bsd>(?: LICENSE)?
bsd-4-clause      (?:original|old) <bsd licen>[sc]e
agpl-3-or-later   (?:gnu )?<affero> general public LICENSEBY_FSF VERSION3(?: 0)?LATER
agpl-3            (?:gnu )?<affero> general public LICENSEBY_FSF VERSION3(?: 0)?
agpl-3-or-later   (?:gnu )?<agpl> ?VERSION3(?: 0)?LATER
agpl-3            (?:gnu )?<agpl> ?VERSION3(?: 0)?
lgpl-3-or-later   (?:gnu )?<lesser general public> LICENSEBY_FSF VERSION3(?: 0)?LATER
lgpl-3            (?:gnu )?<lesser general public> LICENSEBY_FSF VERSION3(?: 0)?
lgpl-3-or-later   (?:gnu )?<lgpl> ?VERSION3(?: 0)?LATER
lgpl-3            (?:gnu )?<lgpl> ?VERSION3(?: 0)?
lgpl-2.1-or-later (?:gnu )?<lesser general public> LICENSEBY_FSF VERSION2 1LATER
lgpl-2.1          (?:gnu )?<lesser general public> LICENSEBY_FSF VERSION2 1
lgpl-2.1-or-later (?:gnu )?<lgpl> ?VERSION2 1LATER
lgpl-2.1          (?:gnu )?<lgpl> ?VERSION2 1
lgpl-2            (?:gnu )?<library general public> LICENSEBY_FSF VERSION2(?: 0)?
gpl-3-or-later    (?:gnu )?<general public licen>[sc]eBY_FSF VERSION3(?: 0)?LATER
gpl-3             (?:gnu )?<general public licen>[sc]eBY_FSF VERSION3(?: 0)?
gpl-3             version 3 of the gnu <general public licen>[sc]e
gpl-3-or-later    (?:gnu )?<gpl> ?VERSION3(?: 0)?LATER
gpl-3             (?:gnu )?<gpl> ?VERSION3(?: 0)?
gpl-2-or-later    (?:gnu )?<general public licen>[sc]eBY_FSF VERSION2(?: 0)?LATER
gpl-2             (?:gnu )?<general public licen>[sc]eBY_FSF VERSION2(?: 0)?
gpl-2             version 2 of the gnu <general public licen>[sc]e
gpl-2-or-later    (?:gnu )?<gpl> ?VERSION2(?: 0)?LATER
gpl-2             (?:gnu )?<gpl> ?VERSION2(?: 0)?
gpl-1             (?:gnu )?<general public licen>[sc]eBY_FSF VERSION1(?: 0)?
gfdl              (?:gnu )?<free documentation licen>[sc]e
mpl-2             <mozilla public> LICENSE VERSION2(?: 0)?
mpl-2             <mpl 2 0>
mpl-1.1           <mozilla public> LICENSE VERSION1 1
mpl-1.1           <mpl 1 1>
epl-2             <eclipse public> LICENSE VERSION2(?: 0)?
epl-2             <epl 2 0>
epl-1             <eclipse public> LICENSE VERSION1(?: 0)?
epl-1             <epl 1 0>
cc-by-nc-nd       <cc by> nc nd
cc-by-nc-sa       <cc by> nc sa
cc-by-nc          <cc by> nc
cc-by-nd          <cc by> nd
cc-by-sa          <cc by> sa
cc-by             <cc by> (?:[1-4] [05]|LICENSE)
cc-by-nc-nd       (?:creative commons )?<attribution> NONCOMMERCIAL NO_DERIVATIVES
cc-by-nc-sa       (?:creative commons )?<attribution> NONCOMMERCIAL SHARE_ALIKE
cc-by-nc          (?:creative commons )?<attribution> NONCOMMERCIAL
cc-by-nd          (?:creative commons )?<attribution> NO_DERIVATIVES
cc-by-sa          (?:creative commons )?<attribution> SHARE_ALIKE
cc-by             <creative commons> attribution
cc-by             <attribution> [1-4] [05] (?:international|unported|generic)
cc-by-nc-nd       <namensnennung> nicht ?kommerziell keine bearbeitung(?:en)?
cc-by-nc-sa       <namensnennung> nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc          <namensnennung> nicht ?kommerziell
cc-by-nd          <namensnennung> keine bearbeitung(?:en)?
cc-by-sa          <namensnennung> weitergabe unter gleichen bedingungen
cc-by-nc-nd       (?:creative commons )?attribution pas d[ ’]<utilisation commerciale> pas de modification
cc-by-nc-sa       (?:creative commons )?attribution pas d[ ’]<utilisation commerciale> partage dans les mêmes conditions
cc-by-nc          (?:creative commons )?attribution pas d[ ’]<utilisation commerciale>
cc-by-sa          (?:creative commons )?<attribution partage> dans les mêmes conditions
cc-by-nc-nd       (?:atribución|reconocimiento) no ?<comercial sin> ?(?:obra ?)?derivadas?
cc-by-nc-sa       (?:atribución|reconocimiento) no ?<comercial compartir> ?igual
cc-by-nc          (?:atribución|reconocimiento) no ?<comercial>
cc-by-sa          (?:atribución|reconocimiento) <compartir> ?igual
cc0               (?:creative commons )?<cc0>(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0               <creative commons> zero
afl-3             <academic free> LICENSE(?: VERSION3 0)?
apsl              <apple public source> LICENSE
artistic-2        <artistic licen>[sc]e VERSION2(?: 0)?
artistic-1        <artistic licen>[sc]e VERSION1(?: 0)?
beerware          beer ?<ware licen>[sc]e
blueoak           <blue oak model> LICENSE
bsl-1             <boost software> LICENSE
busl-1.1          <business source> LICENSE
cddl              <common development and distribution> LICENSE
cdla-permissive   <community data licen>[sc]e agreement permissive
cdla-sharing      <community data licen>[sc]e agreement sharing
cecill            <cecill>(?: [bc]| VERSION2(?: 1)?| LICENSE)
commons-clause    <commons clause> LICENSE condition
cpal              <common public attribution> LICENSE
cpl               <common public licen>[sc]e
cpol              <code project open> LICENSE
dl-de-by          <datenlizenz deutschland> namensnennung
dl-de-zero        <datenlizenz deutschland> zero
ecl               <educational community> LICENSE
edl               <eclipse distribution> LICENSE
elastic-2         <elastic licen>[sc]e VERSION2(?: 0)?
etalab            <licence ouverte>(?: open licence| etalab)
eupl              <european union public> LICENSE
fal               <free art licen>[sc]e
fal               <licence art libre>
fsl               <functional source> LICENSE
ftl               <freetype> (?:project )?LICENSE
hippocratic       <hippocratic licen>[sc]e
hpnd              <historical permission notice> and disclaimer
ipl               <ibm public> LICENSE
isc               <isc licen>[sc]e
lppl              <latex project public> LICENSE
ms-pl             <microsoft public> LICENSE
ms-rl             <microsoft reciprocal> LICENSE
mulanpsl          <mulan> (?:permissive software LICENSE|psl)
nasa              <nasa open source> agreement
ncsa              (?:university of illinois )?<ncsa open source> LICENSE
npl               <netscape public> LICENSE
odbl              (?:open data commons )?<open database> LICENSE
odc-by            <open data commons> attribution LICENSE
pddl              (?:open data commons )?<public domain dedication> and LICENSE
ofl               (?:sil )?<open font> LICENSE
ogl-canada        <open government licen>[sc]e canada
ogl-uk            <open government licen>[sc]e VERSION[123] 0
openldap          <openldap public> LICENSE
openrail          (?:creativeml |bigscience )?open ?<rail m>
openssl           <openssl licen>[sc]e
opl               <open publication> LICENSE
osl               <open software> LICENSE
php               <php licen>[sc]e VERSION3(?: 01?)?
polyform-nc       <polyform> NONCOMMERCIAL(?: LICENSE)?
polyform-shield   <polyform> shield(?: LICENSE)?
postgresql        <postgresql licen>[sc]e
psf-2             <python software foundation> LICENSE
qpl               <q public licen>[sc]e
ruby              <ruby licen>[sc]e
sleepycat         <sleepycat> (?:public )?LICENSE
sspl              <server side public> LICENSE
unicode           <unicode> (?:inc )?LICENSE(?: agreement)?
unlicense         (?:the|under) <unlicense>
upl               <universal permissive> LICENSE
w3c               <w3c> (?:software|document)(?: and document)?(?: notice and)? LICENSE
wtfpl             <wtfpl>
zlib              <zlib>(?: libpng)? LICENSE
zpl               <zope public> LICENSE
"""

# Unversioned license families and general rights statements.
_MENTION_RULES = """
agpl              (?:gnu )?<affero> (?:general public LICENSE|gpl)
agpl              (?:gnu )?<agpl>
lgpl              (?:gnu )?(?:lesser|library) <general public licen>[sc]e
lgpl              (?:gnu )?<lgpl>
gpl               (?:gnu )?<general public licen>[sc]e
gpl               (?:gnu )?<gpl>
gpl               <licence publique générale> gnu
gpl               <licencia pública general>(?: de)? gnu
gfdl              <gfdl>
apache            <apache> (?:software )?LICENSE
artistic          <artistic licen>[sc]e (?:or|and) (?:the )?(?:gnu|gpl)
bsd               <bsd>(?: style| like)? LICENSEd?
mit               <mit style> LICENSE
mit               <mit licen>[sc]ed?
mpl               <mozilla public> LICENSE
epl               <eclipse public> LICENSE
eupl              <eupl> VERSION1 [012]
odbl              <odbl>
ogl               <open government licen>[sc]e
creative-commons  <creative commons>
public-domain     (?:in|into|to) the <public domain>
public-domain     <public domain> (?:mark|dedication)
public-domain     <no known copyright> restrictions
public-domain     <no rights reserved>
public-domain     dans le <domaine public>
public-domain     (?:de|en el) <dominio público>
public-domain     ist <gemeinfrei>
all-rights-reserved <all rights reserved>
all-rights-reserved <alle rechte vorbehalten>
all-rights-reserved <tous droits> réservés
all-rights-reserved <todos los derechos> reservados
all-rights-reserved <todos os direitos> reservados
all-rights-reserved <tutti i diritti> riservati
all-rights-reserved <alle rechten voorbehouden>
non-commercial    for (?:personal (?:and )?)?non ?<commercial> (?:use|purposes) only
non-commercial    <not for commercial> use
no-ai-training    (?:may|must|shall) <not be used> (?:to train|for training) (?:any )?(?:ai|artificial intelligence|machine learning)
no-ai-training    <text and data mining> (?:rights )?(?:are|is) (?:expressly )?reserved
proprietary       <proprietary and confidential>
proprietary       <confidential and proprietary>
proprietary       <end user licen>[sc]e agreement
"""


@dataclass(frozen=True)
class Signature:
    """A ``pattern`` for a ``label``. Its ``confidence``, from 0 to 1, is also its priority."""

    label: str
    keyword: str
    pattern: str
    confidence: float


def parse_signatures(table: str, confidence: float) -> list[Signature]:
    """Parse a rule table into signatures. See the module docstring for the format."""
    signatures = []
    for line in table.strip().splitlines():
        label, pattern = line.split(maxsplit=1)
        pattern = re.sub(
            "|".join(_PATTERN_MACROS), lambda match: _PATTERN_MACROS[match[0]], pattern
        )
        prefix, keyword, suffix = re.split("[<>]", pattern)
        signatures.append(
            Signature(label, keyword, prefix + keyword + suffix, confidence)
        )
    return signatures


SIGNATURES = (
    *parse_signatures(_SPDX_TAG_RULES, 1.0),
    *parse_signatures(_LICENSE_TEXT_RULES, 0.95),
    *parse_signatures(_LICENSE_NAME_RULES, 0.85),
    *parse_signatures(_MENTION_RULES, 0.6),
)
