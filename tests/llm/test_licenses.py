from paddock.llm.licenses import find_licenses

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""


def test_sentences_and_rules(spark):
    texts = {1: "Text. Licensed under the Apache Licence, Version 2.0. More text", 2: "Released under the MIT License.\nLicensed under CC BY-NC 4.0.",
             3: "This work is licensed under the GNU General Public License, version 3.", 4: BSD,
             5: BSD + "3. Neither the name of the author nor others may be used to endorse or promote products, without permission.",
             6: "She gave her permission.", 7: "", 8: None, 9: "no such words"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, licenses string")
    got = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert got == {1: ["Apache-2.0"], 2: ["CC-BY-NC", "MIT"], 3: ["GPL-3.0"], 4: ["BSD-2-Clause"], 5: ["BSD-3-Clause"], 6: [], 7: [], 8: [], 9: []}
    assert find_licenses(docs.limit(0)).count() == 0


def gnu(name, version, end=";"):
    return (f"This program is free software{end} you can redistribute it and/or modify it under the terms of the GNU {name}\nas published by "
            f"the Free Software Foundation{end} either version {version} of the License, or\n(at your option) any later version.\n\n"
            f"This program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\n"
            f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\nGNU {name} for more details.\n")


def test_standard_notices(spark):
    cases = [
        (gnu("General Public License", "3"), ["GPL-3.0-or-later"]), (gnu("General Public License", "2"), ["GPL-2.0-or-later"]),
        (gnu("General Public License", "3", ","), ["GPL-3.0-or-later"]), (gnu("Lesser General Public\nLicense", "2.1"), ["LGPL-2.1-or-later"]),
        (gnu("Affero General Public License", "3"), ["AGPL-3.0-or-later"]),
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\n"
         "file, You can obtain one at https://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
        ('Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.', ["Apache-2.0"]),
        ("The photo is available under CC BY-SA 4.0 here.", ["CC-BY-SA"]), ("Text: CC BY 4.0, data: CC0.", ["CC-BY", "CC0-1.0"]),
        ("Under the terms of version 2 of the GNU General Public License.", ["GPL-2.0"]), ("SPDX-License-Identifier: MIT", ["MIT"]),
        ("Licensed under the MIT License; parts under the Apache License 2.0 and the GNU GPLv3.", ["Apache-2.0", "GPL-3.0", "MIT"]),
        ("Please cc by Friday.", []), ("General Public License " + "and so on " * 50000, []),
        (BSD.replace("notice.", "notice;"), ["BSD-2-Clause"]),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id int, text string")
    got = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert got == {i: names for i, (_, names) in enumerate(cases)}
