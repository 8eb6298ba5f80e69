"""Notices and distinctive passages by which texts state common open licences.

Covered are MIT, ISC, 0BSD, BSD with 2 and 3 clauses, Apache 2.0, MPL 2.0, EPL 1.0
and 2.0, GPL 2 and 3, LGPL 2.1 and 3, AGPL 3, the Unlicense, CC0 and the Creative
Commons licences BY, BY-SA and BY-NC 4.0. A full licence text is known by its title
or a passage of its own, not compared word by word. ``BSD`` stands for the sentence
that all BSD licences open with, which alone doesn't tell their number of clauses.

Words in braces tell a licence from its relatives: a text must have them in place.
"""

_FSF = "General Public License as published by the Free Software Foundation, either version"
_LATER = "of the License, or (at your option) any later version."

# Licence (SPDX identifier, or BSD) and the words of a notice.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, {provided} that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. {THE} SOFTWARE IS PROVIDED"),
    ("Apache-2.0", "Licensed under the Apache License, Version {2.0.}"),
    ("Apache-2.0", "Apache License Version {2.0,} January 2004"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-2-Clause", "in the documentation and/or other materials provided with the distribution. {THIS} SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version {2.}"),
    ("GPL-2.0", "GNU {GENERAL} PUBLIC LICENSE Version {2,} June 1991"),
    ("GPL-2.0-or-later", f"GNU {{{_FSF.replace(' ', '} ', 1)} {{2}} {_LATER}"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version {3.}"),
    ("GPL-3.0", "GNU {GENERAL} PUBLIC LICENSE Version {3,} 29 June 2007"),
    ("GPL-3.0-or-later", f"GNU {{{_FSF.replace(' ', '} ', 1)} {{3}} {_LATER}"),
    ("LGPL-2.1", "GNU {LESSER} GENERAL PUBLIC LICENSE Version {2.1,} February 1999"),
    ("LGPL-2.1-or-later", f"GNU {{Lesser}} {_FSF} {{2.1}} {_LATER}"),
    ("LGPL-3.0", "GNU {LESSER} GENERAL PUBLIC LICENSE Version {3,} 29 June 2007"),
    ("LGPL-3.0-or-later", f"GNU {{Lesser}} {_FSF} {{3}} {_LATER}"),
    ("AGPL-3.0", "GNU {AFFERO} GENERAL PUBLIC LICENSE Version {3,} 19 November 2007"),
    ("AGPL-3.0-or-later", f"GNU {{Affero}} {_FSF} {{3}} {_LATER}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. {2.0.}"),
    ("MPL-2.0", "Mozilla Public License Version {2.0}"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License {v1.0}"),
    ("EPL-1.0", "Eclipse Public License - v {1.0}"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License {2.0}"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License {v2.0}"),
    ("EPL-2.0", "Eclipse Public License - v {2.0}"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 {1.0} Universal"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons {Attribution-NonCommercial} {4.0} International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons {Attribution-ShareAlike} {4.0} International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons {Attribution} {4.0} International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
