"""Known licence sentences and the ordered rules over them.

Sentences are quoted from the published licence texts and notices, lower-cased and reduced to
letters, digits and single blanks.
"""

from __future__ import annotations

#: Full sentences of licence texts and notices, by identifier.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-grant": "licensed under apache license version 2 0 the license",
    "apache-terms": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "mpl-subject": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "lgpl-free": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "lgpl3-free": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "lgpl-hope": "this library is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "agpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "epl-available": "licensed under eclipse public license 2 0 which is available at",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all subject to the following",
    "unlicense-free": "this is free and unencumbered software released into the public domain",
    "zlib-warranty": "this software is provided as is without any express or implied warranty",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "public-domain-is": "this work is in the public domain",
    "public-domain-file": "this file is in the public domain",
    "public-domain-released": "released into the public domain",
    "public-domain-placed": "placed in the public domain",
    "all-rights": "all rights reserved",
}

#: How notices name a licence, by licence identifier. The identifiers of SPDX tags are among the names.
NAMES = {
    "MIT": ["mit", "mit license", "mit licence"],
    "Apache-2.0": ["apache 2 0", "apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache 2 0 license"],
    "GPL-3.0": ["gnu general public license version 3", "gnu general public license v3 0", "gnu gpl v3", "gpl 3 0", "gpl v3", "gplv3", "gpl 3 0 only"],
    "GPL-2.0": ["gnu general public license version 2", "gnu general public license v2 0", "gnu gpl v2", "gpl 2 0", "gpl v2", "gplv2", "gpl 2 0 only"],
    "BSD-3-Clause": ["bsd 3 clause", "bsd 3 clause license", "3 clause bsd license"],
    "BSD-2-Clause": ["bsd 2 clause", "bsd 2 clause license", "2 clause bsd license"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"],
    "CC-BY-4.0": ["cc by 4 0", "creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "CC0-1.0": ["cc0 1 0", "creative commons zero v1 0 universal license"],
    "GPL-3.0-or-later": ["gpl 3 0 or later", "gnu general public license version 3 or later", "gplv3 or later"],
    "GPL-2.0-or-later": ["gpl 2 0 or later", "gnu general public license version 2 or later", "gplv2 or later"],
    "LGPL-2.1": ["lgpl 2 1", "lgpl 2 1 only", "lgplv2 1", "gnu lesser general public license version 2 1"],
    "LGPL-2.1-or-later": ["lgpl 2 1 or later"],
    "LGPL-3.0": ["lgpl 3 0", "lgpl 3 0 only", "lgplv3", "gnu lesser general public license version 3"],
    "LGPL-3.0-or-later": ["lgpl 3 0 or later"],
    "AGPL-3.0": ["agpl 3 0", "agpl 3 0 only", "agplv3", "gnu affero general public license version 3"],
    "AGPL-3.0-or-later": ["agpl 3 0 or later"],
    "EPL-2.0": ["epl 2 0", "eclipse public license 2 0", "eclipse public license version 2 0"],
    "BSL-1.0": ["bsl 1 0", "boost software license 1 0", "boost software license version 1 0"],
    "ISC": ["isc", "isc license"],
    "Unlicense": ["unlicense"],
    "Zlib": ["zlib", "zlib license"],
}
#: How a notice may open before it names the licence; each opening is read as "licensed under".
OPENING = (r"(?:(?:this|the) (?:\w+ ){1,6}(?:is|are) |it is )?(?:dual )?"
           r"(?:licen[sc]ed|released|distributed|(?:made )?available|published|provided) under (?:the )?(?:terms of (?:the )?|an? )?"
           r"|spdx licen[sc]e identifier ")

#: Licence for an ordered run of sentence identifiers. Earlier rules take their sentences first.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-grant", "apache-terms", "apache-copy"]),
    ("Apache-2.0", ["apache-grant", "apache-terms"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-hope"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-2.0-or-later", ["gpl2-free", "gpl-hope"]),
    ("GPL-2.0-or-later", ["gpl2-free"]),
    ("MPL-2.0", ["mpl-subject"]),
    ("LGPL-2.1-or-later", ["lgpl-free", "lgpl-hope"]),
    ("LGPL-2.1-or-later", ["lgpl-free"]),
    ("LGPL-3.0-or-later", ["lgpl3-free", "lgpl-hope"]),
    ("LGPL-3.0-or-later", ["lgpl3-free"]),
    ("AGPL-3.0-or-later", ["agpl-free", "gpl-hope"]),
    ("AGPL-3.0-or-later", ["agpl-free"]),
    ("EPL-2.0", ["epl-available"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Unlicense", ["unlicense-free"]),
    ("Zlib", ["zlib-warranty", "zlib-grant"]),
    ("Zlib", ["zlib-grant"]),
    *(("public domain", [f"public-domain-{how}"]) for how in ("is", "file", "released", "placed")),
    *((name, [f"named-{name}"]) for name in NAMES),
]


def known_sentences() -> dict[str, str]:
    """Identifier of every known normalised sentence, notices that name a licence included."""
    named = {f"licensed under {name}": f"named-{licence}" for licence, names in NAMES.items() for name in names}
    return {text: name for name, text in SENTENCES.items()} | named
