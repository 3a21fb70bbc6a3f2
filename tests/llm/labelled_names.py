"""Synthetic test sentences with person names annotated in square brackets.

The names are not limited to those covered by the starter table or the detection patterns.
"""

LABELLED_SENTENCES = """
The report by [Sarah Whitfield] reached the board on Monday.
[Michael O'Donnell] and [Priya Raman] will chair the meeting in Dublin.
Please forward the invoice to [Thandiwe Nkosi] before the end of March.
According to Dr. [Hyun-Woo Baek], the samples were stored correctly.
[Jean-Pierre Lacombe] a ouvert la séance à Lyon.
Mme [Solène Kerbrat] habite près de la gare.
Gestern sprach [Wolfgang Niedermeier] mit Frau [Özdemir] über den Haushalt.
La doctora [Carmen Ruiz Ortega] trabaja en Sevilla.
[Giuseppe di Stefano] ha comprato una casa a Palermo.
[Ingrid van der Meulen] woont in Utrecht.
Prof. [Adebayo] teaches on Tuesdays, and [Adebayo]'s notes are online.
Hello, my name is [Wiremu Parata] and I need help with my order.
[Robert J. Kowalczyk] signed for the parcel. Signed: [ROBERT KOWALCZYK]
Thanks, [Emily], that solved it.
[Zhou Xun] flew from Beijing to Toronto.
The keynote by [Omar al-Rashid] starts at nine.
[Katarzyna Nowakowska] pracuje w Krakowie.
[Mehmet Yıldırım] dün Ankara'ya gitti.
[Kevin McAllister] left the United States Navy in June.
Sir [Ranulph Tewkesbury] opened the New Market Hall.
[Дмитрий Соколов] приехал в Москву, и [Соколову] дали ключи.
Письмо от [Натальи Вишневской] пришло утром.
Мы поздравили [Сергея Петровича Орлова] с юбилеем.
[Тимофей Лапин] работает в Казани.
Η [Σοφία Καραγιάννη] μένει στην Αθήνα.
Μίλησα με τον [Γιάννη Αλεξίου] χθες.
[Տիգրան Հակոբյան] ապրում է Երևանում։
قال [محمد المصري] إن الاجتماع سيبدأ غدا
وصلت [فاطمة منصور] إلى القاهرة أمس
التقى السيد [طارق] بالوفد في الصباح
אתמול פגשתי את [יוסף כהן] בחיפה
[राहुल शर्मा] ने दिल्ली में नया घर खरीदा।
कल श्रीमती [प्रिया] [जोशी] बैठक में आईं।
[김민준]은 어제 서울에 도착했다.
회의에서 [박하늘] 씨가 발표했다.
[王秀英]昨天在上海买了房子。
我们请[李国强]先生发言。
[田中]さんは東京に住んでいます。
""".strip().split("\n")
