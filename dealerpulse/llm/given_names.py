"""Given names by which a full name is found without a title before it.

Names that are also everyday words, such as May or Will, are left out.
"""

FEMALE = frozenset((
    "abigail ada adele adriana agatha agnes aisha alejandra alexandra alice alicia alina amanda amelia amina amy ana anastasia andrea angela angelika anita anja anna anne annette annika antonia "
    "astrid audrey aurora ayesha barbara beatrice beatriz becky bella bernadette bertha beth betty bianca birgit brenda brigitte britta camila camille carla carmen carol carolina caroline catherine "
    "cecilia celine chantal charlotte chiara chloe christa christina christine claire clara claudia colette concepción cornelia cristina cynthia daniela deborah denise diana dolores donna dora "
    "doris dorothea dorothy edith elaine eleanor elena elisa elisabeth elizabeth elke ella ellen eloise elsa emilia emily emma erika esther eva evelyn fatima fernanda fiona florence frances "
    "francesca françoise frida gabriela gabriele geneviève gertrud gisela giulia gloria greta gudrun hannah hanna heather heidi heike helen helena helga hélène hilda ida inès inés ines ingrid irene iris "
    "irma isabel isabella isabelle jacqueline jana jane janet jasmin jeanne jennifer jessica joan joanna josefina josephine juana judith julia juliette karen karin karolina kate katharina katherine "
    "kathleen katja kelly khadija kimberly kristina larissa laura lauren lea léa leila lena leonie leticia lieselotte linda lisa lucia lucía lucie lucy luisa lydia madeleine magdalena manon margaret "
    "margarita margot maria maría mariam mariana marie marina marion marlene marta martha martina mary mathilde megan melanie melissa mercedes mia michelle miriam molly monica monika mónica monique nadia "
    "nadine nancy natalia natalie nathalie nicole nina noor nora odette olga olivia paloma pamela patricia paula pauline petra pilar priya rachel ramona raquel rebecca regina renate rita roberta rocío "
    "rosa rosalie rosemary ruth sabine sabrina samantha sandra sara sarah shirley silvia simone sofia sofía sonia sophia sophie stefanie stella stephanie susan susana susanne sylvia sylvie tamara tania "
    "tatiana teresa theresa tina ulrike ursula ute valentina valeria valérie vanessa vera verónica veronica veronika victoria virginia vivian wendy xenia yasmin yolanda yvonne zainab zoe "
    "анна анастасия валентина вера виктория галина дарья евгения екатерина елена ирина ксения лариса людмила марина мария надежда наталия наталья нина оксана ольга полина светлана софья татьяна юлия").split())
MALE = frozenset((
    "aaron abdul abdullah abraham adam adolf adrian ahmed alan albert alberto alejandro alex alexander alexandre alfonso alfred ali allen álvaro andré andreas andrés andrew ángel anthony antoine anton "
    "antonio armando arnold arthur arturo axel benedikt benjamin benoît bernard bernd björn boris brandon brian bruno carl carlos charles christian christoph christophe christopher claude clemens "
    "craig dale daniel dario david dennis derek didier diego dieter dietrich dmitri dominik donald douglas dylan eduardo edward edwin elias emil emilio emmanuel enrique eric erich ernst esteban "
    "étienne eugene fabian felipe felix fernando florian francis francisco françois frank franz fred frederick friedrich fritz gabriel gary george georg georges gerald gerard gérard gerhard gilbert "
    "giovanni giuseppe gonzalo gordon gregory guillaume guillermo gunther günter gustav hans harald harold harry hassan heinrich heinz helmut henri henry herbert hermann horst howard hubert hugo "
    "hussein ian ibrahim ignacio igor isaac ivan jack jacob jacques jaime jakob james jan jason javier jean jeffrey jens jeremy jérôme jerry jesús joachim joaquín joe johann johannes john jonas "
    "jonathan jordan jorge josé jose josef joseph joshua josé juan jules julien julio jürgen justin karl keith kenneth kevin klaus konrad kurt lars laurent lawrence leo leon leonard leonardo louis "
    "luca lucas ludwig luis luke lukas manfred manuel marc marcel marco marcos marcus mario markus martin mateo mathieu matthew matthias maurice max maximilian michael michel miguel mikhail mohamed "
    "mohammed moritz muhammad nathan neil nicholas nick nicolas niklas nikolai noah norbert olaf oliver olivier omar oscar oskar otto pablo pascal patrick paul pedro peter philip philipp philippe "
    "pierre rafael rainer ralf ralph ramón raúl raymond reinhard rené ricardo richard robert roberto roger roland rolf roman ronald rudolf ryan salvador samuel santiago scott sean sebastian sébastien "
    "sergei sergio siegfried simon stefan stéphane stephen steven stuart sven theodor theodore thierry thomas tobias todd tomás tom tony ulrich uwe valentin victor vincent vladimir volker walter "
    "werner wilhelm william wolfgang xavier yannick yusuf yves "
    "александр алексей анатолий андрей антон борис вадим валерий василий виктор виталий владимир вячеслав геннадий георгий григорий денис дмитрий евгений иван игорь илья кирилл константин максим "
    "михаил николай олег павел пётр роман сергей степан фёдор юрий").split())
