"""Sentences, headers and addresses that identify a licence, as patterns over lower-case words."""

# One rule a line: label, keywords of which every matching text holds one, pattern.
_RULES = r"""
gpl-1|foundation|gnu general public license as published by the free software foundation either version 1
gpl-2|foundation|gnu general public license as published by the free software foundation (?:inc )?(?:either )?version 2
gpl-3|foundation|gnu general public license as published by the free software foundation (?:inc )?(?:either )?version 3
gpl-2|foundation|gnu general public license version 2 (?:only )?as published by the free software foundation
gpl-3|foundation|gnu general public license version 3 (?:only )?as published by the free software foundation
lgpl-2|foundation|gnu (?:library|lesser) general public license as published by the free software foundation (?:inc )?(?:either )?version 2 of the license
lgpl-2.1|foundation|gnu lesser general public license as published by the free software foundation (?:inc )?(?:either )?version 2 1
lgpl-3|foundation|gnu lesser general public license as published by the free software foundation (?:inc )?(?:either )?version 3(?: of the license)?
lgpl-2.1|foundation|gnu lesser general public license version 2 1 (?:only )?as published by the free software foundation
lgpl-3|foundation|gnu lesser general public license version 3 (?:only )?as published by the free software foundation
agpl-3|foundation|gnu affero general public license as published by the free software foundation (?:inc )?(?:either )?version 3(?: of the license)?
agpl-3|foundation|gnu affero general public license version 3 (?:only )?as published by the free software foundation
gfdl|documentation|permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
gpl-1|1989|gnu general public license version 1 february 1989
gpl-2|1991|gnu general public license version 2 june 1991
gpl-3|2007|gnu general public license version 3 29 june 2007
lgpl-2|1991|gnu library general public license version 2 june 1991
lgpl-2.1|1999|gnu lesser general public license version 2 1 february 1999
lgpl-3|2007|gnu lesser general public license version 3 29 june 2007
agpl-3|2007|gnu affero general public license version 3 19 november 2007
gpl-2|freedom|the licenses for most software are designed to take away your freedom to share and change it
gpl-3|practical|the licenses for most software and other practical works are designed to take away your freedom
gpl-3|copyleft|the gnu general public license is a free copyleft license for software and other kinds of works
agpl-3|affero|the gnu affero general public license is a free copyleft license for software and other kinds of works
lgpl-2.1|lesser|this is the first released version of the lesser gpl
gpl-classpath|linking|linking this library statically or dynamically with other modules is making a combined work based on this library
gpl-gcc|runtime|gcc runtime library exception
gpl-3|gnu|gnu org licenses gpl 3 0
gpl-2|gnu|gnu org licenses (?:old licenses )?gpl 2 0
lgpl-3|gnu|gnu org licenses lgpl 3 0
lgpl-2.1|gnu|gnu org licenses (?:old licenses )?lgpl 2 1
agpl-3|gnu|gnu org licenses agpl 3 0
gfdl|gnu|gnu org licenses fdl(?: 1 [1-3])?
mit|opensource|opensource org licenses? mit(?: license)?
apache-2|opensource|opensource org licenses? apache 2 0
bsd-2-clause|opensource|opensource org licenses? bsd 2 clause
bsd-3-clause|opensource|opensource org licenses? bsd 3 clause
isc|opensource|opensource org licenses? isc
mit|mit|use of this source code is governed by an mit style license
bsd|bsd|use of this source code is governed by a bsd style license
apache-2|apache|use of this source code is governed by (?:the|an) apache(?: 2 0)? license
mit|substantial|the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit-0|mit|mit no attribution
x11|consortium|the name of the x consortium shall not be used in advertising
json|evil|the software shall be used for good not evil
isc|appear|provided that the above copyright notice and this permission notice appear in all copies
hpnd|documentation|permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation for any purpose
curl|fee|permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted
bsd-3-clause|endorse|may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause|berkeley|this product includes software developed by the university of california berkeley
bsd-3-clause-clear|patent|no express or implied licenses to any party s patent rights are granted by this license
bsd-patent|patent|bsd 2 clause plus patent license
apache-1.1|apache|this product includes software developed by the apache software foundation
apache-1.1|apache|the apache software license version 1 1
apache-2|apache|apache license version 2 0 january 2004
apache-2|apache|apache org licenses license 2 0
apache-2|compliance|you may not use this file except in compliance with the license you may obtain a copy of the license at
apache-2|asf|the asf licenses this file to you under the apache license
apache-2-llvm|llvm|apache license v ?2 0 with llvm exceptions?
mpl-1.0|mozilla|mozilla public license version 1 0
mpl-1.1|mozilla|the contents of this file are subject to the mozilla public license version 1 1
mpl-1.1|mozilla|mozilla org mpl mpl 1 1
mpl-2|mozilla|mozilla org (?:en us )?mpl 2 0
mpl-2|incompatible|this source code form is incompatible with secondary licenses
npl-1.1|netscape|netscape public license(?: version)? 1 [01]
epl-1|eclipse|made available under the terms of the eclipse public license v ?1 0
epl-2|eclipse|made available under the terms of the eclipse public license v ?2 0
epl-2|eclipse|eclipse org legal epl 2 0
epl-1|eclipse|eclipse org legal epl v10
edl-1|eclipse|eclipse distribution license v(?:ersion)? ?1 0
cddl-1|distribution|subject to the terms of the common development and distribution license
cddl-1.1|distribution|common development and distribution license cddl version 1 1
cpl-1|common|the accompanying program is provided under the terms of this common public license
ipl-1|ibm|ibm public license(?: version)? 1 0
ms-pl|microsoft|microsoft public license ms pl
ms-rl|microsoft|microsoft reciprocal license ms rl
zlib|altered|altered source versions must be plainly marked as such and must not be misrepresented as being the original software
zlib|arising|in no event will the authors be held liable for any damages arising from the use of this software
libpng|png|png reference library license version 2
bzip2|bzip2|this program bzip2 the associated library libbzip2 and all documentation are copyright
ijg|jpeg|this software is based in part on the work of the independent jpeg group
unlicense|unlicense|unlicense org
unlicense|compiled|anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary
wtfpl|fuck|you just do what the fuck you want to
beerware|beer beerware|(?:the )?beer ?ware license
beerware|beer|if we meet some day and you think this stuff is worth it you can buy me a beer
boost-1|boost|boost org license 1 0
boost-1|boost|boost software license version 1 0 august 17th 2003
artistic-1|artistic|the artistic license preamble the intent of this document is to state the conditions under which a package may be copied
artistic-2|artistic|the artistic license 2 0 copyright c 2000 2006 the perl foundation
perl|perl|(?:you can redistribute it and or modify it )?under the same terms as perl(?: 5)?(?: itself)?
python-2|psf|psf license agreement for python
python-2|python|python software foundation license version 2
cnri-python|cnri|cnri (?:open source )?license agreement
postgresql|postgresql|postgresql database management system formerly known as postgres
openssl|openssl|this product includes software developed by the openssl project
ssleay|cryptographic|this product includes cryptographic software written by eric young
php-3|php|this source file is subject to version 3 0(?: ?1)? of the php license
php-3|php|this product includes php software freely available from
zend-2|zend|this source file is subject to version 2 00 of the zend license
zpl-2.1|zope|zope public license(?: zpl)?(?: version)? 2 1
ruby|ruby|ruby is copyrighted free software by yukihiro matsumoto
ruby|ruby|under the same terms as ruby(?: itself)?
vim|vim|there are no restrictions on distributing unmodified copies of vim
tcl|tcl|(?:under the )?tcl tk license
ncsa|illinois|university of illinois ncsa open source license
w3c|w3c|w3c software (?:and document )?(?:notice and )?license
unicode|unicode|unicode(?: inc)? license agreement data files and software
icu|icu|icu license icu 1 8 1 and later
intel|intel|intel open source license
sissl|sun|sun industry standards source license
apsl-2|apple|apple public source license(?: version)? 2 0
qpl-1|q|the q public license version 1 0
lppl-1.3c|latex|latex project public license(?: either)?(?: version)?(?: 1 3c?)?
sleepycat|sleepycat|sleepycat license
afl-3|academic|licensed under the academic free license version 3 0
osl-3|open|licensed under the open software license version 3 0
ecl-2|educational|educational community license(?: version)? 2 0
eupl-1.2|eupl|licensed under the eupl
eupl-1.1|european|european union public licen[sc]e v(?:ersion)? ?1 1
cecill-2.1|cecill|cecill (?:free software )?license(?: agreement)?(?: version)? 2 1
cecill-b|cecill|cecill b
cecill-c|cecill|cecill c
mulan-2|mulan|mulan (?:psl ?v2|permissive software license v(?:ersion)? ?2)
upl-1|universal|universal permissive license(?: v(?:ersion)? ?1 0)?
blueoak-1|oak|blue oak model license(?: 1 0 0)?
ofl-1.1|font|this font software is licensed under the sil open font license version 1 1
ofl-1.1|sil|scripts sil org ofl
ofl-1.1|reserved|with reserved font name
bitstream-vera|bitstream|bitstream vera is a trademark of bitstream
ubuntu-font|ubuntu|ubuntu font licen[sc]e(?: version)?(?: 1 0)?
cern-ohl-2|cern|cern open hardware licen[sc]e version 2
tapr-ohl|tapr|tapr open hardware license
solderpad|solderpad|solderpad hardware licen[sc]e
cc0|waived|to the extent possible under law .{1,80}? has waived all copyright and related or neighboring rights
cc0|creativecommons|creativecommons org publicdomain zero 1 0
public-domain|creativecommons|creativecommons org publicdomain mark 1 0
cc-by|creativecommons|creativecommons org licenses by [1-4] \d
cc-by-sa|creativecommons|creativecommons org licenses by sa [1-4] \d
cc-by-nd|creativecommons|creativecommons org licenses by nd [1-4] \d
cc-by-nc|creativecommons|creativecommons org licenses by nc [1-4] \d
cc-by-nc-sa|creativecommons|creativecommons org licenses by nc sa [1-4] \d
cc-by-nc-nd|creativecommons|creativecommons org licenses by nc nd [1-4] \d
cc-by-sa|creative|text is available under the creative commons attribution share ?alike license
odbl-1|database|made available under the open database license
odbl-1|opendatacommons|opendatacommons org licenses odbl
odc-by-1|opendatacommons|opendatacommons org licenses by
pddl-1|opendatacommons|opendatacommons org licenses pddl
ogl-3|government|open government licen[sc]e(?: v(?:ersion)? ?3 0)?
ogl-3|sector|contains public sector information licensed under the open government licen[sc]e
etalab-2|etalab|(?:licence ouverte )?etalab 2 0
dl-de-by-2|deutschland|datenlizenz deutschland namensnennung(?: version)? 2 0
cdla-permissive-2|community|community data license agreement permissive(?: version)? 2 0
cdla-sharing-1|community|community data license agreement sharing(?: version)? 1 0
public-domain|domain|this (?:work|file|code|software|program) is (?:hereby )?in the public domain
public-domain|disclaims|the author disclaims copyright to this source code
public-domain|105|pursuant to title 17 section 105 of the united states code
sspl-1|server|server side public license(?: v(?:ersion)? ?1)?
elastic-2|elastic|elastic license(?: v(?:ersion)?)? ?2(?: 0)?
commons-clause|commons|commons clause license condition
busl-1.1|business|use of this software is governed by the business source license
polyform-nc-1|polyform|polyform noncommercial license(?: 1 0 0)?
polyform-sb-1|polyform|polyform small business license(?: 1 0 0)?
fsl-1.1|functional|functional source license(?: version)? 1 1
prosperity-3|prosperity|prosperity public license(?: 3 0 0)?
parity-7|parity|parity public license(?: 7 0 0)?
hippocratic|hippocratic|hippocratic license
openrail|openrail rail|(?:creativeml |bigscience |bigcode )?open ?rail(?: m)?(?: license)?
llama|llama|llama (?:[23](?: [1-3])? )?community license(?: agreement)?
gemma|gemma|gemma terms of use
proprietary|confidential|(?:this (?:document|file|software) (?:is|contains) )?(?:proprietary and confidential|confidential and proprietary)
proprietary|unauthorized|unauthorized (?:copying|reproduction|distribution|use) (?:or distribution )?of this (?:file|software|document|work|material)
proprietary|reproduced|no part of this (?:publication|book|document|work) may be reproduced
proprietary|permission|may not be (?:reproduced|copied|redistributed|republished) without (?:the )?(?:prior |express )?(?:written )?permission
non-commercial|commercial noncommercial|for (?:personal and )?non ?commercial use only
non-commercial|commercial|free for (?:personal|academic|research) use not for commercial use
"""

LICENSE_TEXTS = [tuple(line.split("|", 2)) for line in _RULES.strip().splitlines()]
